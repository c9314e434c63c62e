"""Published batches, the control cycle and its preview."""

from __future__ import annotations

from datetime import datetime

from vigil.plans import publishing
from vigil.plans.checks import deploy_and_run_checks, preview_definition_changes, run_check_suite
from vigil.plans.publishing import publish_checked_batches
from vigil.sources.history import read_results
from vigil.sources.partitions import new_table
from vigil.sources.schemas import LANDED_ORDERS_SCHEMA

BATCHES = "batch_id long, target_table string, source_file string, started_at timestamp, finished_at timestamp, reported_rows long, status string"


def landing(spark, folder: str, log: dict[int, tuple], landed: dict[int, int]) -> str:
    """A folder whose batches landed and reported these numbers of rows."""
    at = datetime(2024, 1, 5)
    rows = [
        (100 * batch + i, i, None, "S", " new", 1.0, "EUR", None, at, batch, "f", "{")
        for batch, n in landed.items() for i in range(n)
    ]
    rows += rows[:1]  # the loader wrote one row twice
    spark.createDataFrame(rows, LANDED_ORDERS_SCHEMA).write.mode("append").parquet(f"{folder}/landed_orders.parquet")
    logged = [(b, "landed_orders", "f", at, at, *entry) for b, entry in log.items()]
    spark.createDataFrame(logged, BATCHES).write.parquet(f"{folder}/load_batches.parquet")
    return folder


def test_rows_are_published_or_held_back(spark, scratch):
    landed = {1: 3, 2: 2, 3: 2, 4: 2, 5: 1}
    log = {1: (4, " Succeeded\n"), 2: (5, "SUCCEEDED"), 3: (2, "FAILED"), 4: (None, "SUCCEEDED")}
    first = landing(spark, f"{scratch}/first", log, landed)
    published, held_back = new_table("published"), new_table("held_back")
    for _ in range(2):  # a rerun adds nothing
        rows = publish_checked_batches(spark, first, published, held_back).collect()
        assert sorted(r.row_id for r in rows) == [100, 101, 102]
        assert rows[0].status == " new" and rows[0].payload == "{"
        held = sorted((r.batch_id, r.reason) for r in spark.table(held_back).collect())
        assert held == [
            (2, "row_count_differs"), (2, "row_count_differs"), (3, "not_succeeded"), (3, "not_succeeded"),
            (4, "row_count_unknown"), (4, "row_count_unknown"), (5, "not_logged"),
        ]
    # Batch 1 turns out to be wrong, and batch 2 is mended.
    second = landing(spark, f"{scratch}/second", {1: (9, "SUCCEEDED"), 2: (2, "SUCCEEDED")}, {1: 3, 2: 2})
    rows = publish_checked_batches(spark, second, published, held_back).collect()
    assert {r.batch_id for r in rows} == {2}
    assert {r.batch_id for r in spark.table(held_back).select("batch_id").collect()} == {1, 3, 4, 5}


def test_rows_of_a_large_batch_move_once(spark, monkeypatch):
    monkeypatch.setattr(publishing, "ROWS_PER_TASK", 3)
    rows = spark.createDataFrame([(i % 20, 1 + i % 2, "p") for i in range(40)], "row_id long, batch_id long, payload string")
    once = publishing._once(rows, spark.createDataFrame([(1, 20)], "batch_id long, n long"))
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r.row_id for r in once.collect()) == list(range(0, 20, 2))


def test_control_cycle_and_preview(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    new = deploy_and_run_checks(spark, tables, out_dir=scratch).collect()
    old = run_check_suite(spark, tables).collect()
    assert read_results(spark, f"{scratch}/history").count() == len(new)
    before, after = ({r.check_id: r.result for r in rows if r.check_id} for rows in (old, new))
    changed = {i: (before.get(i), after.get(i)) for i in {*before, *after} if before.get(i) != after.get(i)}
    preview = {r.check_id: (r.old_result, r.new_result) for r in preview_definition_changes(spark, tables).collect()}
    assert changed and preview == changed
