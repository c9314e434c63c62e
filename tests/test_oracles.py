"""Every job with DuckDB SQL stating its result matches that SQL at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_connection
from vigil.plans import checks, definitions, history, landing, publishing, shared, streams
from vigil.plans.oracles import oracle_queries

JOBS = {
    "check_freshness": landing.landed_load_freshness,
    "duplicate_keys": landing.landed_duplicate_orders,
    "check_uniqueness": landing.landed_order_uniqueness,
    "compare_metrics": landing.source_landed_metrics,
    "check_consistency": landing.source_landed_consistency,
    "reconcile_keys": landing.source_landed_order_ids,
    "reconcile_keys_summary": landing.source_landed_order_id_summary,
    "reconcile_keys_daily": landing.daily_order_id_reconciliation,
    "batch_row_count_consistency": landing.batch_row_counts,
    "reconcile_batches_to_landed": landing.batch_log_vs_landed_ids,
    "cumulative_uniqueness_by_batch": landing.uniqueness_by_batch,
    "freshness_backfill_hourly": landing.hourly_freshness_backfill,
    "landed_latest_per_order": landing.latest_landed_per_order,
    "daily_amount_consistency": landing.daily_amount_consistency,
    "late_arrivals": landing.late_arrivals,
    "hot_key_share": landing.hot_customers,
    "batch_freshness_audit": landing.batch_log_audit,
    "filtered_freshness_checks": landing.filtered_load_freshness,
    "freshness_by_store": landing.store_freshness,
    "uniqueness_key_sets": landing.landed_candidate_keys,
    "duplicate_keys_per_batch": landing.duplicate_orders_per_batch,
    "exact_duplicate_rows": landing.exact_duplicate_rows,
    "top_duplicate_keys": landing.most_repeated_orders,
    "diff_source_to_landed": landing.source_to_landed_changes,
    "normalize_run_details": history.normalized_details,
    "consistency_metric_history": history.consistency_metric_history,
    "freshness_lag_history": history.freshness_lag_history,
    "latest_verdict_per_check": history.latest_verdicts,
    "daily_verdict_counts": history.daily_verdict_counts,
    "verdict_transitions": history.verdict_transitions,
    "failure_streaks": history.failure_streaks,
    "check_health_summary": history.check_health,
    "row_count_anomalies": history.row_count_anomalies,
    "dedupe_run_history": history.deduplicated_history,
    "retention_prune_history": history.retained_history,
    "append_results": history.append_twice,
    "verdict_definition_versions": history.verdict_versions,
    "publish_checked_batches": publishing.publish_checked_batches,
    "profile_landing_tables": landing.landing_profile,
    "suite_regressions": history.suite_regressions,
    "status_drift": landing.status_drift,
    "landed_payload_validity": landing.payload_validity,
    "orphan_runs": history.orphan_runs,
    "silent_checks": history.silent_checks,
    "overdue_checks": history.overdue_checks,
    "sync_definitions": definitions.sync_definitions,
    "definitions_as_of": definitions.definitions_as_of,
    "net_definition_changes": definitions.net_definition_changes,
    "definition_change_audit": definitions.definition_change_audit,
    "change_feed_quarantine": definitions.feed_quarantine,
    "register_definitions": definitions.register_definitions,
    "definition_coverage": definitions.coverage,
    "freshness_fixture": shared.events_freshness_cases,
    "uniqueness_fixture": shared.shared_key_uniqueness,
    "consistency_fixture": shared.orders_lineitem_consistency,
    "reconcile_fixture": shared.shared_key_reconciliation,
    "functionality_check": checks.functionality_definitions,
    "monitor_freshness_stream": streams.landed_freshness_stream,
    "monitor_uniqueness_stream": streams.landed_uniqueness_stream,
    "stream_batch_reconciliation": streams.landed_batch_reconciliation,
    "follow_definition_changes": streams.follow_definition_changes,
    "find_ranges_to_reload": landing.ranges_to_reload,
    "check_incoming_batches": landing.incoming_batches,
    "publish_daily_order_changes": publishing.publish_daily_order_changes,
    "follow_landed_orders": streams.follow_landed_orders,
    "stream_duplicate_alerts": streams.landed_duplicate_alerts,
}


def test_every_oracle_has_a_job():
    assert set(oracle_queries()) <= set(JOBS), set(oracle_queries()) - set(JOBS)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_oracle(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    df = JOBS[name](spark, tables)
    assert_same_rows(df, duck_connection(tables), oracle_queries()[name])


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_oracle_on_odd_rows(spark, data_dir, name):
    """The small copy of the tables with NULLs, repeated rows and keys."""
    tables = f"{data_dir}/odd"
    df = JOBS[name](spark, tables)
    assert_same_rows(df, duck_connection(tables), oracle_queries()[name])


def test_checks_module_imports():
    assert callable(checks.run_check_suite)
