"""The suite runner on hand-made definitions and tables."""

from __future__ import annotations

import json
from datetime import datetime

from vigil.plans.suite import evaluate_definitions, mapping_resolver, run_suite
from vigil.session import utc
from vigil.sources.schemas import DEFINITION_COLUMNS, DEFINITION_SCHEMA
from vigil.sources.history import read_results


def definition(**kw):
    base = dict.fromkeys(DEFINITION_COLUMNS)
    base.update(check_name="n", target_schema="s", target_table="t", schedule="1 HOUR", is_active=True, threshold_diff=0.05)
    base.update(kw)
    return tuple(base[c] for c in DEFINITION_COLUMNS)


def test_suite_verdicts_errors_and_history(spark, scratch):
    t = spark.createDataFrame(
        [(1, "a", datetime(2024, 1, 31, 23, 30)), (1, "b", datetime(2024, 1, 31, 23, 50)), (2, "abc", None)],
        "k int, s string, ts timestamp",
    )
    spark.createDataFrame([(2,)], "n int").createOrReplaceTempView("suite_src")
    spark.createDataFrame([(3,)], "n int").createOrReplaceTempView("suite_tgt")
    defs = spark.createDataFrame(
        [
            definition(check_id="F", check_type="FRESHNESS", columns_key="ts", reference_value=60),
            definition(check_id="Fbad", check_type="FRESHNESS", columns_key="s", reference_value=60),
            definition(check_id="Fcol", check_type="FRESHNESS", columns_key="no_such_column", reference_value=60),
            definition(check_id="U", check_type="UNIQUENESS", columns_key="k"),
            definition(check_id="U2", check_type="UNIQUENESS", columns_key="k, s", where_clause="k = 1"),
            definition(check_id="C", check_type="CONSISTENCY", consistency_source_query="SELECT n FROM suite_src",
                       consistency_target_query="SELECT n FROM suite_tgt", threshold_diff=None),
            definition(check_id="M", check_type="UNIQUENESS", columns_key="k", target_table="missing"),
            definition(check_id="off", check_type="UNIQUENESS", columns_key="k", is_active=False),
        ],
        DEFINITION_SCHEMA,
    )
    resolve = mapping_resolver({"s.t": t})
    rows = {r.check_id: r for r in run_suite(spark, defs, f"{scratch}/h", utc(2024, 2, 1), resolve).collect()}
    assert set(rows) == {"F", "Fbad", "Fcol", "U", "U2", "C", "M"}
    assert rows["F"].result == "OK" and json.loads(rows["F"].details)["total_rows"] == 3
    assert rows["Fbad"].result == "ERROR" and rows["Fcol"].result == "ERROR"
    assert (rows["U"].result, json.loads(rows["U"].details)["duplicate_keys"]) == ("KO", 1)
    assert rows["U2"].result == "OK"
    assert rows["C"].result == "KO" and json.loads(rows["C"].details)["n"]["rel_diff"] == 0.5
    assert json.loads(rows["M"].details) == {"error": "table or view not found: s.missing"}
    assert len({r.executed_at for r in rows.values()}) == 1
    run_suite(spark, defs, f"{scratch}/h", utc(2024, 2, 1), resolve)
    assert read_results(spark, f"{scratch}/h").count() == 14


def test_selected_and_unknown_ids(spark):
    t = spark.createDataFrame([(1,), (2,)], "k int")
    defs = spark.createDataFrame(
        [definition(check_id="U", check_type="UNIQUENESS", columns_key="k"), definition(check_id="V", check_type="UNIQUENESS", columns_key="k")],
        DEFINITION_SCHEMA,
    )
    out = evaluate_definitions(spark, defs, utc(2024, 2, 1), mapping_resolver({"s.t": t}), check_ids=["U", "nope"])
    got = sorted((r.check_id, r.result) for r in out.collect())
    assert got == [("U", "OK"), ("nope", "ERROR")]


def test_an_overflowing_metric_leaves_other_verdicts(spark):
    defs = spark.createDataFrame(
        [
            ("big", "big", "CONSISTENCY", "s", "t", "daily", "SELECT 9e31 AS m", "SELECT -9e31 AS m"),
            ("same", "same", "CONSISTENCY", "s", "t", "daily", "SELECT 1 AS m", "SELECT 1 AS m"),
        ],
        "check_id string, check_name string, check_type string, target_schema string, target_table string, schedule string, "
        "consistency_source_query string, consistency_target_query string",
    )
    rows = {r.check_id: r for r in evaluate_definitions(spark, defs, utc(2024, 2, 1)).collect()}
    assert rows["same"].result == "OK", rows["same"].details
    assert rows["big"].result in ("KO", "ERROR")
