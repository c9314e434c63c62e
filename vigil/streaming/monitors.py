"""Checks re-evaluated on a stream, cumulatively.

Each verdict covers every row seen so far (no watermark, no row dropped as
late), so after any batch it equals the batch check over all rows so far.

* Freshness keeps one streaming aggregate row (max and count).
* Uniqueness and duplicate alerts keep a running count per key, and store each
  key that repeats once, with the micro-batch in which its second row arrived.
* Batch reconciliation keeps landed row counts per load batch.

A silent source produces no micro-batch, so a stream cannot report its own
staleness: schedule the batch freshness check against the current clock too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import KO, OK, as_timestamp, freshness_verdict, key_struct, passes, sla_floor
from vigil.functions.evidence import evidence_json
from vigil.session import now_utc
from vigil.sources.schemas import FRESHNESS, RESULT_SCHEMA, UNIQUENESS
from vigil.sources.stores import MICRO_BATCH, BatchSink


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its progress and its outputs.

    A run ends once it has read what is there. With ``every``, an interval such as
    ``"5 minutes"``, it keeps looking for new rows until it is stopped.
    """

    checkpoint: str
    output: str
    max_files_per_trigger: int | None = None
    every: str | None = None


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def _launch(query_writer, run: StreamRun):
    writer = query_writer.option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(processingTime=run.every) if run.every else writer.trigger(availableNow=True)
    return writer.start()


def _finish(*queries) -> None:
    """Wait until all queries have ended; raises what ended one early."""
    for query in queries:
        query.awaitTermination()


def reading_all(each: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``each`` for the micro-batches of a stream with state. Spark wants such a
    batch read to its end, also when it comes again and nothing is left to store."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.count()
            each(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def _start(query_writer, run: StreamRun) -> None:
    _finish(_launch(query_writer, run))


_FRESHNESS_VERDICT = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField("max_date", T.TimestampType()),
        T.StructField("sla_minutes", T.LongType()),
        T.StructField("total_rows", T.LongType()),
    ]
)


def _history_rows(verdict: DataFrame, check_id: str, check_name: str, check_type: str, evidence, as_of: datetime) -> DataFrame:
    return verdict.select(
        F.lit(check_id).alias("check_id"),
        F.lit(check_name).alias("check_name"),
        F.lit(check_type).alias("check_type"),
        "result",
        evidence.alias("details"),
        F.lit(as_of).cast("timestamp").alias("executed_at"),
    )


def monitor_freshness(
    stream: DataFrame,
    column: str,
    sla_minutes: int,
    as_of: datetime | None,
    run: StreamRun,
    check_id: str = "stream_freshness",
    where: str | None = None,
) -> DataFrame:
    """Run the freshness monitor over everything available and return the
    latest cumulative verdict ``(result, max_date, sla_minutes, total_rows)``.
    Without a fixed ``as_of``, each micro-batch is judged by the time it runs at.

    Each micro-batch appends one FRESHNESS row to the history sink at
    ``<output>/history`` and its typed verdict to ``<output>/verdicts``.
    """
    spark = stream.sparkSession
    verdicts = BatchSink(spark, f"{run.output}/verdicts")
    history = BatchSink(spark, f"{run.output}/history")
    mask = passes(where)
    agg = stream.agg(
        F.max(F.when(mask, as_timestamp(column))).alias("max_date"),
        F.count_if(mask).alias("total_rows"),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        clock = as_of or now_utc()
        verdict = batch.select(
            freshness_verdict(F.col("max_date"), sla_floor(clock, sla_minutes)).alias("result"),
            "max_date",
            F.lit(sla_minutes).cast("long").alias("sla_minutes"),
            F.col("total_rows").cast("long").alias("total_rows"),
        )
        verdicts.write(verdict, batch_id)
        evidence = evidence_json(F.struct("max_date", "sla_minutes", "total_rows"))
        history.write(_history_rows(verdict, check_id, check_id, FRESHNESS, evidence, clock), batch_id)

    _start(agg.writeStream.outputMode("complete").foreachBatch(reading_all(each)), run)
    return latest(verdicts, _FRESHNESS_VERDICT)


def latest(sink: BatchSink, schema: T.StructType) -> DataFrame:
    """Rows of the highest committed batch of a sink."""
    rows = sink.read(schema)
    top = rows.agg(F.max(MICRO_BATCH).alias(MICRO_BATCH))
    return rows.join(top, MICRO_BATCH, "left_semi").select(*schema.fieldNames())


_UNIQUENESS_VERDICT = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField("duplicate_keys", T.LongType()),
        T.StructField("key_columns", T.StringType()),
        T.StructField("total_rows", T.LongType()),
    ]
)


def store_new_repeats(counts: DataFrame, keys: list[str], marks: BatchSink, batch_id: int) -> DataFrame:
    """Store and return the ``keys`` of ``counts`` with ``n`` > 1 that no earlier
    micro-batch stored: those that repeat for the first time. ``counts`` are the
    running counts of the keys that changed in this one."""
    schema = counts.select(*keys).schema
    if not marks.is_committed(batch_id):
        repeated = counts.where("n > 1").select(*keys)
        known = marks.read(schema)
        same = reduce(and_, (repeated[k].eqNullSafe(known[k]) for k in keys))
        marks.write(repeated.join(known, same, "left_anti"), batch_id)
    return counts.sparkSession.read.schema(schema).parquet(marks.path_of(batch_id))


def monitor_uniqueness(
    stream: DataFrame,
    keys: str,
    as_of: datetime | None,
    run: StreamRun,
    check_id: str = "stream_uniqueness",
    where: str | None = None,
) -> DataFrame:
    """Run the uniqueness monitor over everything available and return the
    latest cumulative verdict ``(result, duplicate_keys, key_columns,
    total_rows)``; one UNIQUENESS history row per micro-batch, at ``as_of`` or the
    time it runs at.

    The stream keeps a running count per key, and each micro-batch gets the keys
    whose count changed. Those that repeat for the first time are stored as such,
    so a key is counted once whatever the clock does. One extra group, fed by
    every row, carries the running row count.
    """
    spark = stream.sparkSession
    verdicts = BatchSink(spark, f"{run.output}/verdicts")
    history = BatchSink(spark, f"{run.output}/history")
    marks = BatchSink(spark, f"{run.output}/repeated")
    rows = stream if where is None else stream.where(passes(where))
    key = key_struct(keys)
    key_type = rows.select(key.alias("k")).schema["k"].dataType
    groups = F.array(
        F.struct(F.lit(0).alias("kind"), key.alias("k")),
        F.struct(F.lit(1).alias("kind"), F.lit(None).cast(key_type).alias("k")),
    )
    state = rows.select(F.inline(groups)).groupBy("kind", "k").agg(F.count(F.lit(1)).alias("n"))

    def each(batch: DataFrame, batch_id: int) -> None:
        if not verdicts.is_committed(batch_id):
            rows = batch.where("kind = 1").agg(F.max("n")).first()[0]
            repeated = store_new_repeats(batch.where("kind = 0"), ["k"], marks, batch_id).count()
            previous = verdicts.latest_before(batch_id)
            dups, total = 0, 0
            if previous is not None:
                prev = spark.read.schema(_UNIQUENESS_VERDICT).parquet(verdicts.path_of(previous)).first()
                dups, total = prev.duplicate_keys, prev.total_rows
            dups = dups + repeated
            total = total if rows is None else rows
            row = [(OK if dups == 0 else KO, dups, keys, total)]
            verdicts.write(spark.createDataFrame(row, _UNIQUENESS_VERDICT), batch_id)
        verdict = spark.read.schema(_UNIQUENESS_VERDICT).parquet(verdicts.path_of(batch_id))
        evidence = evidence_json(F.struct("duplicate_keys", "key_columns", "total_rows"))
        history.write(_history_rows(verdict, check_id, check_id, UNIQUENESS, evidence, as_of or now_utc()), batch_id)

    _start(state.writeStream.outputMode("update").foreachBatch(reading_all(each)), run)
    return latest(verdicts, _UNIQUENESS_VERDICT)


def monitor_history(run: StreamRun, spark: SparkSession) -> DataFrame:
    """The history rows a monitor appended, one per committed micro-batch."""
    return BatchSink(spark, f"{run.output}/history").read(RESULT_SCHEMA)


def duplicate_alerts(stream: DataFrame, key: str, ts: str, run: StreamRun) -> DataFrame:
    """Alert once per key when its second row arrives.

    A running count per key tells which keys repeat for the first time in a
    micro-batch; :func:`alerts` reads them, each stored once, while the stream
    goes on. Beside it, each micro-batch stores the number of rows and the two
    smallest ``ts`` values of its keys (equal values counted separately). The
    result merges these by key: ``(key, second_<ts>, n)`` for keys with at least
    two rows.
    """
    spark = stream.sparkSession
    updates = BatchSink(spark, f"{run.output}/updates")
    marks = BatchSink(spark, f"{run.output}/alerts")
    keyed = stream.select(key, F.unix_micros(F.col(ts)).alias("t"))

    def each(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        updates.write(_first_two(batch, key).join(counts, F.col("k").eqNullSafe(F.col(key))).drop("k"), batch_id)

    def alert(batch: DataFrame, batch_id: int) -> None:
        store_new_repeats(batch, [key], marks, batch_id)

    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    _finish(
        _launch(counts.writeStream.outputMode("update").foreachBatch(reading_all(alert)), replace(run, checkpoint=f"{run.checkpoint}/alerts")),
        _launch(keyed.writeStream.outputMode("append").foreachBatch(each), replace(run, checkpoint=f"{run.checkpoint}/updates")),
    )
    return current_duplicates(updates, keyed.schema[key], ts)


def _first_two(rows: DataFrame, key: str) -> DataFrame:
    """``(k, times)``: the two smallest ``t`` of each key."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col("t").asc_nulls_last()))
    few = rows.select(key, "t", rank.alias("r")).where("r <= 2")
    return few.groupBy(F.col(key).alias("k")).agg(F.array_sort(F.collect_list("t")).alias("times"))


def _updates_schema(key_field: T.StructField) -> T.StructType:
    times = T.StructField("times", T.ArrayType(T.LongType()))
    return T.StructType([times, T.StructField(key_field.name, key_field.dataType), T.StructField("n", T.LongType())])


def current_duplicates(updates: BatchSink, key_field: T.StructField, ts: str) -> DataFrame:
    key, rows = key_field.name, updates.read(_updates_schema(key_field))
    totals = rows.groupBy(key).agg(F.sum("n").alias("n")).where("n >= 2")
    times = _first_two(rows.select(key, F.explode("times").alias("t")), key)
    second = F.timestamp_micros(F.get("times", F.lit(1))).alias(f"second_{ts}")
    return totals.join(times, F.col("k").eqNullSafe(F.col(key)), "left").select(key, second, "n")


def alerts(run: StreamRun, spark: SparkSession, key_field: T.StructField) -> DataFrame:
    """The alerts raised so far: ``(key, micro_batch)``, one row per key, with
    the batch in which it reached two rows."""
    return BatchSink(spark, f"{run.output}/alerts").read(T.StructType([key_field])).select(key_field.name, MICRO_BATCH)


def running_counts(stream: DataFrame, key: str, run: StreamRun) -> DataFrame:
    """Row counts per ``key`` kept current from a stream: ``(key, n)``.

    A streaming grouped count in update mode; each micro-batch stores the
    keys whose count changed, and the result takes every key's newest count.
    """
    spark = stream.sparkSession
    updates = BatchSink(spark, f"{run.output}/counts")
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    schema = T.StructType([stream.schema[key], T.StructField("n", T.LongType())])

    def each(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch.select(key, F.col("n").cast("long").alias("n")), batch_id)

    _start(counts.writeStream.outputMode("update").foreachBatch(reading_all(each)), run)
    rows = updates.read(schema)
    newest = rows.groupBy(key).agg(F.max(F.struct(MICRO_BATCH, "n")).alias("w"))
    return newest.select(key, F.col("w.n").alias("n"))


def monitor_stream(stream: DataFrame, definition, run: StreamRun, as_of: datetime | None = None) -> DataFrame:
    """Monitor a stream with one declared FRESHNESS or UNIQUENESS definition
    (a definitions row or a mapping with the definition columns).

    Returns the latest cumulative verdict of the matching monitor; history
    rows carry the definition's ``check_id``. Consistency compares arbitrary
    queries and has no incremental form: run it in batch on a cadence.
    """
    d = definition.asDict() if hasattr(definition, "asDict") else dict(definition)
    if d["check_type"] == FRESHNESS:
        return monitor_freshness(
            stream, d["columns_key"], int(d["reference_value"]), as_of, run, d["check_id"], d.get("where_clause")
        )
    if d["check_type"] == UNIQUENESS:
        return monitor_uniqueness(stream, d["columns_key"], as_of, run, d["check_id"], d.get("where_clause"))
    raise ValueError(f"check type {d['check_type']!r} cannot be monitored on a stream")
