"""Streaming jobs over a folder of tables.

Each job reads its table's file(s) from ``tables_dir`` as a file stream with
a declared schema (any split into files works; each file is one or more
micro-batches), keeps its checkpoint and outputs under a fresh folder of the
shared root (or ``out_dir``), and returns the final result once all
available data is processed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.definitions import is_active
from vigil.plans.checks import expose_tables
from vigil.plans.definitions import read_definitions, validated_definitions
from vigil.plans.landing import batch_row_count_verdicts
from vigil.session import use_utc, utc, work_dir
from vigil.sources.partitions import new_table
from vigil.sources.schemas import CHANGE_SCHEMA, LANDED_ORDERS_SCHEMA
from vigil.sources.tables import read_table, table_path
from vigil.streaming.cadence import rerun_on_cadence
from vigil.streaming.current import follow_current
from vigil.streaming.follow import follow_changes
from vigil.streaming.monitors import (
    StreamRun,
    duplicate_alerts,
    file_stream,
    monitor_freshness,
    monitor_history,
    monitor_uniqueness,
    running_counts,
)

CLOCK = utc(2024, 2, 1)


def _run(spark: SparkSession, job: str, out_dir: str | None, max_files: int | None = None) -> StreamRun:
    root = out_dir or work_dir(spark, job)
    return StreamRun(checkpoint=f"{root}/checkpoint", output=f"{root}/output", max_files_per_trigger=max_files)


def landed_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    return file_stream(spark, _stream_path(tables_dir, "landed_orders"), LANDED_ORDERS_SCHEMA, max_files=max_files)


def _stream_path(tables_dir: str, name: str) -> str:
    """A pattern that matches only the table itself. A stream takes a single
    file by a pattern but not by its plain path, and a folder by either."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def follow_definition_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the definitions current from their change feed read as a stream."""
    use_utc(spark)
    feed = file_stream(spark, _stream_path(tables_dir, "definition_changes"), CHANGE_SCHEMA)
    return follow_changes(feed, read_definitions(spark, tables_dir), ["check_id"], _run(spark, "follow_definition_changes", out_dir))


def follow_landed_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, table: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep a table of the current version of every order up to date while landed
    rows stream in, with the number of rows that each order has."""
    run = _run(spark, "follow_landed_orders", out_dir)
    stream = landed_stream(spark, tables_dir, max_files)
    return follow_current(stream, "order_id", ["loaded_at", "row_id"], table or new_table("current_orders"), run)


def landed_freshness_stream(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK, out_dir: str | None = None) -> DataFrame:
    """Freshness of landed_orders.loaded_at (SLA 60 minutes) re-evaluated per micro-batch."""
    run = _run(spark, "monitor_freshness_stream", out_dir)
    return monitor_freshness(landed_stream(spark, tables_dir), "loaded_at", 60, as_of, run, "landed_freshness")


def landed_uniqueness_stream(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK, out_dir: str | None = None) -> DataFrame:
    """Uniqueness of landed_orders.order_id re-evaluated per micro-batch."""
    run = _run(spark, "monitor_uniqueness_stream", out_dir)
    return monitor_uniqueness(landed_stream(spark, tables_dir), "order_id", as_of, run, "landed_uniqueness")


def landed_duplicate_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One alert per order id when its second landed row arrives."""
    run = _run(spark, "stream_duplicate_alerts", out_dir)
    return duplicate_alerts(landed_stream(spark, tables_dir), "order_id", "loaded_at", run)


def landed_batch_reconciliation(spark: SparkSession, tables_dir: str, tolerance: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """Landed row counts per load batch kept current from the stream and
    compared with the loader's reported counts."""
    run = _run(spark, "stream_batch_reconciliation", out_dir)
    counts = running_counts(landed_stream(spark, tables_dir), "batch_id", run)
    batches = (
        read_table(spark, tables_dir, "load_batches")
        .groupBy("batch_id")
        .agg(F.first("status").alias("status"), F.first("reported_rows").alias("reported_rows"))
    )
    joined = batches.join(counts.withColumnRenamed("n", "landed_rows"), "batch_id", "left")
    return batch_row_count_verdicts(joined, tolerance)


def stream_results_history(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK, out_dir: str | None = None) -> DataFrame:
    """Both landed_orders monitors writing their per-batch verdicts to the
    results history, then restarted from their checkpoints: the restart
    replays nothing, so the history holds exactly one row per monitor and
    committed micro-batch. Returns those history rows with their batch id."""
    root = out_dir or work_dir(spark, "stream_results_sink")
    fresh = StreamRun(f"{root}/freshness/checkpoint", f"{root}/freshness/output")
    unique = StreamRun(f"{root}/uniqueness/checkpoint", f"{root}/uniqueness/output")
    for _ in range(2):
        monitor_freshness(landed_stream(spark, tables_dir), "loaded_at", 60, as_of, fresh, "landed_freshness")
        monitor_uniqueness(landed_stream(spark, tables_dir), "order_id", as_of, unique, "landed_uniqueness")
    return monitor_history(fresh, spark).unionByName(monitor_history(unique, spark))


def consistency_rerun_loop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-run the declared consistency checks on their cadence while
    landed_orders rows keep arriving; returns the stored verdicts."""
    use_utc(spark)
    expose_tables(spark, tables_dir)
    defs = validated_definitions(spark, tables_dir).where(F.col("reason").isNull() & is_active()).drop("reason")
    run = _run(spark, "consistency_rerun_loop", out_dir)
    return rerun_on_cadence(landed_stream(spark, tables_dir), "loaded_at", defs, run)


__all__ = [
    "follow_definition_changes",
    "follow_landed_orders",
    "landed_freshness_stream",
    "landed_uniqueness_stream",
    "landed_duplicate_alerts",
    "landed_batch_reconciliation",
    "stream_results_history",
    "consistency_rerun_loop",
]
