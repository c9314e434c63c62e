"""Streams that keep tables and verdicts current, stopped and started between
micro-batches, with batches that come again."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, duck_connection
from tests.test_streaming import repeat_last_batch
from vigil.operators.incoming import judge_batches
from vigil.operators.keys import KeyCase
from vigil.operators.freshness import FreshnessCase
from vigil.operators.ranges import count_differences, differing_ranges
from vigil.plans.declared import monitored_checks
from vigil.plans.oracles import oracle_queries
from vigil.plans.publishing import publish_daily_order_changes
from vigil.session import utc
from vigil.sources.partitions import new_table
from vigil.sources.schemas import LANDED_ORDERS_SCHEMA
from vigil.sources.tables import read_table
from vigil.streaming.current import follow_current
from vigil.streaming.declared import monitor_cases
from vigil.streaming.monitors import StreamRun, file_stream


def test_current_orders_after_restarts_and_repeated_batches(spark, data_dir, scratch):
    tables, folder, table = f"{data_dir}/odd", f"{scratch}/landed", new_table("current")
    parts = read_table(spark, tables, "landed_orders").randomSplit([0.4, 0.2, 0.4], seed=3)
    run = StreamRun(f"{scratch}/checkpoint", f"{scratch}/output")
    for i, part in enumerate(parts):
        part.coalesce(2).write.mode("append").parquet(folder)
        stream = file_stream(spark, folder, LANDED_ORDERS_SCHEMA, "*.parquet", 1)
        found = follow_current(stream, "order_id", ["loaded_at", "row_id"], table, run, width=5000)
        repeat_last_batch(run.checkpoint)
    found = follow_current(stream, "order_id", ["loaded_at", "row_id"], table, run, width=5000)
    assert_same_rows(found, duck_connection(tables), oracle_queries()["follow_landed_orders"])


def test_batch_replaces_only_its_own_partitions(spark, scratch):
    folder, table = f"{scratch}/rows", new_table("current")
    run = StreamRun(f"{scratch}/checkpoint", f"{scratch}/output")
    for rows in ([(1, 1, "a"), (-1, 1, "b"), (25, 1, "c")], [(1, 0, "late"), (2, 5, None)]):
        spark.createDataFrame(rows, "k long, t long, v string").coalesce(1).write.mode("append").parquet(folder)
        found = follow_current(file_stream(spark, folder, spark.read.parquet(folder).schema), "k", ["t"], table, run, width=10)
    assert sorted((r.k, r.v, r.n_rows) for r in found.collect()) == [(-1, "b", 1), (1, "a", 2), (2, None, 1), (25, "c", 1)]
    written = {r.range_start: r.micro_batch for r in spark.table(table).collect()}
    assert written == {-10: 0, 0: 1, 20: 0}


def test_rounds_judge_by_their_own_clock(spark, scratch):
    folder, seen = f"{scratch}/rows", []
    now = datetime.now()
    run = StreamRun(f"{scratch}/checkpoint", f"{scratch}/output")
    cases = [KeyCase("k"), FreshnessCase("", "t", 60), KeyCase("t", "k = 'none'")]
    waves = [[("a", now)], [("a", now), ("b", now), (None, None)], None, [(None, now), ("a", now)]]
    for wave in waves:  # the third round has no new rows
        if wave:
            spark.createDataFrame(wave, "k string, t timestamp").coalesce(1).write.mode("append").parquet(folder)
        stream = file_stream(spark, folder, spark.read.parquet(folder).schema)
        verdicts = monitor_cases(stream, cases, run, lambda _, clock: seen.append(clock))
        found = sorted((r.case, r.result, r.duplicate_keys, r.total_rows) for r in verdicts.collect())
        repeat_last_batch(run.checkpoint)
    assert found == [(0, "KO", 2, 6), (1, "OK", None, 6), (2, "OK", 0, 0)]
    assert seen == sorted(set(seen)) and len(seen) == 4
    # Keys are stored beside the stream, which would hold them all in memory.
    assert not Path(run.checkpoint, "state").exists()


def test_incoming_batches_in_any_order(spark, scratch):
    def judged(rows):
        df = spark.createDataFrame(rows, "k long, b int")
        return sorted(tuple(r) for r in judge_batches(df, "k", "b", f"{scratch}/keys", width=10).collect())

    assert judged([(1, 1), (2, 1), (2, 3), (-5, 3)]) == [(1, "OK", 2, 0, 0), (3, "KO", 2, 1, 0)]
    last = [(5, 4), (5, 4), (-5, 4), (99, 4)]
    assert judged(last) == judged(last) == [(4, "KO", 3, 1, 1)]
    # A batch that comes late is judged against lower ones only, and counts for higher ones.
    assert judged([(99, 2), (1, 2)]) == [(2, "KO", 2, 1, 0)]
    assert judged([(99, 3)]) == [(3, "KO", 1, 1, 0)]
    assert judged([]) == []


def test_only_ranges_that_differ_are_compared(spark):
    source = spark.createDataFrame([(i, "a", 0.0) for i in range(-20, 40)] + [(77, None, 1.0)], "k long, x string, y double")
    target = source.where("k NOT IN (5, 77)").selectExpr("k", "if(k = -1, NULL, x) AS x", "-y AS y")
    target = target.unionByName(spark.createDataFrame([(105, "a", 1.0)], target.schema))
    assert sorted(r[0] for r in differing_ranges(source, target, "k", ["x", "y"], 10).collect()) == [-10, 0, 70, 100]
    found = sorted(tuple(r) for r in count_differences(source, target, "k", ["x", "y"], 10).collect())
    assert found == [(-10, 0, 0, 1), (0, 1, 0, 0), (70, 1, 0, 0), (100, 0, 1, 0)]


@pytest.mark.parametrize("folder", ["odd"])
def test_published_changes_lead_to_the_current_orders(spark, data_dir, folder):
    tables, table, days = f"{data_dir}/{folder}", new_table("changes"), []
    for _ in range(2):  # publishing again adds nothing
        changes = publish_daily_order_changes(spark, tables, table)
        days.append(changes.count())
    assert days[0] == days[1]
    current = {}
    for r in sorted(changes.collect(), key=lambda r: (r.day, r.action)):  # DELETE before INSERT
        if r.action == "DELETE":
            assert r.is_update and current.pop(r.order_id) == (r.status, r.payload, r.order_ts)
        else:
            assert r.order_id not in current
            current[r.order_id] = (r.status, r.payload, r.order_ts)
    latest = spark.sql(f"SELECT order_id, max_by(struct(status, payload, order_ts), struct(loaded_at, row_id)) AS v FROM parquet.`{tables}/landed_orders.parquet` GROUP BY order_id")
    assert current == {r.order_id: tuple(r.v) for r in latest.collect()}
