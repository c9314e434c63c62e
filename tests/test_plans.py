"""Physical plans: filters reach the scan, one scan per uniqueness check,
only needed columns are read, and no Python runs in batch jobs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from vigil.operators.freshness import check_freshness
from vigil.operators.uniqueness import check_uniqueness
from vigil.plans import approx, definitions, history, landing
from vigil.session import utc
from vigil.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_freshness_filter_and_columns_reach_the_scan(spark, data_dir):
    landed = read_table(spark, f"{data_dir}/sf0.01", "landed_orders")
    p = plan(check_freshness(landed, "loaded_at", 60, "store_code = 'ST-0042'", utc(2024, 2, 1)))
    assert "PushedFilters: [IsNotNull(store_code), EqualTo(store_code,ST-0042)]" in p
    assert "ReadSchema: struct<store_code:string,loaded_at:timestamp>" in p


def test_uniqueness_scans_once(spark, data_dir):
    landed = read_table(spark, f"{data_dir}/sf0.01", "landed_orders")
    p = plan(check_uniqueness(landed, "order_id"))
    assert len(re.findall(r"^\(\d+\) Scan parquet", p, re.M)) == 1
    assert "ReadSchema: struct<order_id:bigint>" in p
    assert "partial_count" in p


BATCH_JOBS = [
    landing.landed_load_freshness,
    landing.landed_order_uniqueness,
    landing.source_landed_consistency,
    landing.daily_order_id_reconciliation,
    landing.uniqueness_by_batch,
    landing.hourly_freshness_backfill,
    landing.daily_amount_consistency,
    landing.source_to_landed_changes,
    landing.landed_candidate_keys,
    history.verdict_transitions,
    history.row_count_anomalies,
    history.failure_streaks,
    history.normalized_details,
    definitions.definition_change_audit,
    approx.load_delay_quantiles,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_dir, job):
    p = plan(job(spark, f"{data_dir}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in p
