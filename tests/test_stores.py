"""Stored tables: appends keep every row, partitions are replaced as a whole, and
replays are harmless."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from vigil.sources.history import append_results, dated, read_results
from vigil.sources.partitions import drop_partitions, new_table, partition_values, replace_partitions
from vigil.sources.schemas import RESULT_SCHEMA
from vigil.sources.stores import BatchSink, SnapshotStore


def verdicts(spark):
    rows = [
        ("A", "n", "FRESHNESS", "OK", "{}", datetime(2024, 1, 1, 5)),
        ("A", "n", "FRESHNESS", "KO", "{}", datetime(2024, 1, 20, 5)),
        ("B", "n", "UNIQUENESS", None, "{}", datetime(2024, 1, 20, 6)),
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def test_appends_keep_every_row(spark, scratch):
    for _ in range(2):
        append_results(verdicts(spark), f"{scratch}/history")
    rows = read_results(spark, f"{scratch}/history").collect()
    assert len(rows) == 6 and {r.executed_date for r in rows} == {date(2024, 1, 1), date(2024, 1, 20)}
    # Any reader of Parquet sees the same rows.
    assert spark.read.parquet(f"{scratch}/history").count() == 6


def test_partitions_are_replaced_and_dropped_as_a_whole(spark):
    table = new_table("history")
    rows = dated(verdicts(spark))
    replace_partitions(rows.unionByName(rows), table, "executed_date")
    replace_partitions(spark.table(table).distinct(), table, "executed_date")
    assert spark.table(table).count() == 3
    replace_partitions(rows.where("check_id = 'B'"), table, "executed_date")
    assert sorted(r.check_id for r in spark.table(table).collect()) == ["A", "B"]
    values = [r.value for r in partition_values(spark, table, "executed_date").collect()]
    assert sorted(values) == ["2024-01-01", "2024-01-20"]
    drop_partitions(spark, table, "executed_date", ["2024-01-01", "2023-01-01"])
    assert [r.check_id for r in spark.table(table).collect()] == ["B"]
    drop_partitions(spark, table, "executed_date", [])


def test_snapshots_keep_previous_versions(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/snap")
    first = store.write(spark.range(3))
    second = store.write(spark.range(5))
    assert first != second and store.latest_path() == second
    assert spark.read.parquet(first).count() == 3 and store.read().count() == 5


def test_batch_sink_is_exactly_once(spark, scratch):
    sink = BatchSink(spark, f"{scratch}/sink")
    assert sink.write(spark.range(2), 0)
    assert not sink.write(spark.range(7), 0)
    assert sink.write(spark.range(1), 1)
    assert sink.latest_before(5) == 1 and sink.latest_before(1) == 0 and sink.latest_before(0) is None
    from pyspark.sql import types as T

    got = sorted((r.micro_batch, r.id) for r in sink.read(T.StructType([T.StructField("id", T.LongType())])).collect())
    assert got == [(0, 0), (0, 1), (1, 0)]


def test_current_state_upsert_is_order_free_and_idempotent(spark, data_dir, scratch):
    from vigil.plans.landing import latest_landed_per_order, merge_latest
    from vigil.sources.tables import read_table

    tables = f"{data_dir}/sf0.01"
    landed = read_table(spark, tables, "landed_orders")
    once = latest_landed_per_order(spark, tables, f"{scratch}/state")
    again = latest_landed_per_order(spark, tables, f"{scratch}/state")
    a, b, c = landed.randomSplit([0.3, 0.3, 0.4], seed=5)
    stepwise = merge_latest(merge_latest(merge_latest(None, c), a), b)

    def rows(df):
        return sorted(tuple(str(x) for x in r) for r in df.collect())

    assert rows(once) == rows(again) == rows(stepwise)
    assert once.count() == landed.select("order_id").distinct().count()


def test_parallel_appends_store_every_row_once(spark, scratch):
    for expected in (12, 24):  # a new history, then an existing one
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(lambda _: append_results(verdicts(spark), f"{scratch}/history"), range(4)))
        assert read_results(spark, f"{scratch}/history").count() == expected
