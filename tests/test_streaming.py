"""Streams equal batch: tables split into files that arrive in two waves,
with a restart from the checkpoint in between."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vigil.operators.freshness import check_freshness
from vigil.operators.uniqueness import check_uniqueness
from vigil.plans.definitions import read_definitions, read_feed, synced
from vigil.plans.landing import batch_row_counts
from vigil.session import utc
from vigil.sources.schemas import CHANGE_SCHEMA, LANDED_ORDERS_SCHEMA
from vigil.sources.tables import read_table
from vigil.streaming.follow import follow_changes
from vigil.streaming.monitors import (
    StreamRun,
    alerts,
    duplicate_alerts,
    file_stream,
    monitor_freshness,
    monitor_history,
    monitor_uniqueness,
    running_counts,
)

CLOCK = utc(2024, 2, 1)


def repeat_last_batch(checkpoint: str) -> None:
    """Take back the note that the last micro-batch is done, as if the job had
    been stopped just before it was written."""
    commits = f"{checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def waves(df, folder, n_files=2):
    first, second = df.randomSplit([0.5, 0.5], seed=11)
    return [
        lambda: first.repartition(n_files).write.mode("append").parquet(folder),
        lambda: second.repartition(n_files).write.mode("append").parquet(folder),
    ]


def test_monitors_equal_batch_checks(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    landed = read_table(spark, tables, "landed_orders")
    folder = f"{scratch}/landed"
    fresh = StreamRun(f"{scratch}/f/cp", f"{scratch}/f/out", 1)
    unique = StreamRun(f"{scratch}/u/cp", f"{scratch}/u/out", 1)
    for write in waves(landed, folder):
        write()
        f = monitor_freshness(file_stream(spark, folder, LANDED_ORDERS_SCHEMA, "*.parquet", 1), "loaded_at", 60, CLOCK, fresh)
        u = monitor_uniqueness(file_stream(spark, folder, LANDED_ORDERS_SCHEMA, "*.parquet", 1), "order_id", CLOCK, unique)
    assert tuple(f.first()) == tuple(check_freshness(landed, "loaded_at", 60, None, CLOCK).first())
    assert tuple(u.first()) == tuple(check_uniqueness(landed, "order_id").first())
    # One history row per micro-batch, none added by the restart.
    assert monitor_history(fresh, spark).count() == 4
    assert monitor_history(unique, spark).select("micro_batch").distinct().count() == 4


def test_duplicate_alerts_and_batch_counts(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    landed = read_table(spark, tables, "landed_orders")
    folder = f"{scratch}/landed"
    run = StreamRun(f"{scratch}/a/cp", f"{scratch}/a/out", 1)
    counts_run = StreamRun(f"{scratch}/c/cp", f"{scratch}/c/out", 1)
    for write in waves(landed, folder):
        write()
        got = duplicate_alerts(file_stream(spark, folder, LANDED_ORDERS_SCHEMA, "*.parquet", 1), "order_id", "loaded_at", run)
        counts = running_counts(file_stream(spark, folder, LANDED_ORDERS_SCHEMA, "*.parquet", 1), "batch_id", counts_run)
    from pyspark.sql import Window

    w = Window.partitionBy("order_id").orderBy("loaded_at")
    ranked = landed.withColumn("rn", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
    want = ranked.where("rn = 2").select("order_id", F.col("loaded_at").alias("second_loaded_at"), "n")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    raised = alerts(run, spark, landed.schema["order_id"])
    assert raised.count() == raised.select("order_id").distinct().count() == want.count()
    exact = landed.groupBy("batch_id").count()
    assert sorted(tuple(r) for r in counts.collect()) == sorted(tuple(r) for r in exact.collect())
    assert batch_row_counts(spark, tables).count() > 0


def test_follow_changes_equals_sync(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    defs = read_definitions(spark, tables)
    feed = read_feed(spark, tables)
    folder = f"{scratch}/feed"
    # Later commits arrive first: the newest half of the feed, then the rest.
    newest = feed.where(F.col("seq") >= 1500)
    oldest = feed.where(F.col("seq") < 1500)
    run = StreamRun(f"{scratch}/cp", f"{scratch}/out", 1)
    for part in (newest, oldest):
        part.repartition(2).write.mode("append").parquet(folder)
        got = follow_changes(file_stream(spark, folder, CHANGE_SCHEMA, "*.parquet", 1), defs, ["check_id"], run)
    want = synced(defs, feed)

    def key(df):
        return sorted((tuple(str(x) for x in r) for r in df.collect()))

    assert key(got) == key(want)
    again = follow_changes(file_stream(spark, folder, CHANGE_SCHEMA, "*.parquet", 1), defs, ["check_id"], run)
    assert key(again) == key(want)


def test_uniqueness_monitor_counts_keys_in_the_batch_they_repeat(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    folder = f"{scratch}/keys"
    # Made-up keys: B repeats inside the first batch, A across the first two,
    # C gets three more rows in the third, D and a NULL key never repeat
    # until the NULL key's second row in the third batch.
    batches = [
        [("A", 1), ("B", 1), ("B", 2), ("C", 1), ("D", 1), (None, 1)],
        [("A", 2)],
        [("A", 3), ("C", 2), ("C", 3), ("C", 4), (None, 2)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{i}")
    run = StreamRun(f"{scratch}/cp", f"{scratch}/out", 1)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)
    for _ in range(2):  # the last batch comes again
        final = monitor_uniqueness(stream, "k", CLOCK, run)
        assert tuple(final.first()) == ("KO", 4, "k", 12)
        repeat_last_batch(run.checkpoint)
    import json

    per_batch = sorted(
        (r.micro_batch, json.loads(r.details)["duplicate_keys"], json.loads(r.details)["total_rows"])
        for r in monitor_history(run, spark).collect()
    )
    assert per_batch == [(0, 1, 6), (1, 2, 7), (2, 4, 12)]


def test_monitor_stream_dispatches_on_definition(spark, data_dir, scratch):
    import pytest

    from vigil.streaming.monitors import monitor_stream

    tables = f"{data_dir}/sf0.01"
    landed = read_table(spark, tables, "landed_orders")
    stream = file_stream(spark, tables, LANDED_ORDERS_SCHEMA, "landed_orders.parquet")
    fresh = {"check_id": "F", "check_type": "FRESHNESS", "columns_key": "loaded_at", "reference_value": 60,
             "where_clause": "store_code = 'ST-0042'"}
    got = monitor_stream(stream, fresh, StreamRun(f"{scratch}/f/cp", f"{scratch}/f/out"), CLOCK).first()
    assert tuple(got) == tuple(check_freshness(landed, "loaded_at", 60, "store_code = 'ST-0042'", CLOCK).first())
    unique = {"check_id": "U", "check_type": "UNIQUENESS", "columns_key": "order_id, batch_id", "where_clause": None}
    got = monitor_stream(stream, unique, StreamRun(f"{scratch}/u/cp", f"{scratch}/u/out"), CLOCK).first()
    assert tuple(got) == tuple(check_uniqueness(landed, "order_id, batch_id").first())
    with pytest.raises(ValueError):
        monitor_stream(stream, {"check_type": "CONSISTENCY"}, StreamRun(f"{scratch}/c/cp", f"{scratch}/c/out"), CLOCK)


def test_jobs_read_tables_stored_as_folders(spark, data_dir, scratch):
    from vigil.plans import streams

    tables, folder = f"{data_dir}/sf0.01", f"{scratch}/tables"
    for name, order in (("landed_orders", "loaded_at"), ("definition_changes", "seq")):
        read_table(spark, tables, name).repartitionByRange(3, order).write.parquet(f"{folder}/{name}.parquet")
    for name in ("load_batches", "check_definitions"):
        read_table(spark, tables, name).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.landed_freshness_stream, streams.landed_batch_reconciliation, streams.follow_definition_changes):
        single, parts = (sorted(map(str, job(spark, d).collect())) for d in (tables, folder))
        assert single == parts and single
