"""Freshness: is the newest timestamp of a table within an SLA of a clock?

A check reads ``max(column)`` and ``count(*)`` after an optional filter and
passes when ``max >= as_of - sla_minutes`` (inclusive; future values pass).
No rows, or only NULL timestamps, give KO. ``total_rows`` counts every row
after the filter, NULL timestamps and repeated rows included.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.columns import as_timestamp, freshness_verdict, passes, sla_floor, text_is_blank
from vigil.session import now_utc


def check_freshness(
    df: DataFrame,
    column: str,
    sla_minutes: int,
    where: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """One row ``(result, max_date, sla_minutes, total_rows)``.

    ``column`` may be any date or timestamp expression over ``df``. The filter
    is applied with ``where`` so that Catalyst pushes it into the scan.
    """
    clock = as_of or now_utc()
    rows = df if text_is_blank(where) else df.where(F.expr(where))
    agg = rows.agg(
        F.max(as_timestamp(column)).alias("max_date"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return agg.select(
        freshness_verdict(F.col("max_date"), sla_floor(clock, sla_minutes)).alias("result"),
        F.col("max_date"),
        F.lit(sla_minutes).cast("long").alias("sla_minutes"),
        F.col("total_rows"),
    )


@dataclass(frozen=True)
class FreshnessCase:
    """One freshness check among several evaluated over the same table."""

    case_id: str
    column: str
    sla_minutes: int
    where: str | None = None


def freshness_cases(
    df: DataFrame, cases: Sequence[FreshnessCase], as_of: datetime | None = None
) -> DataFrame:
    """Evaluate many freshness checks over one table in a single scan.

    Each case becomes a conditional ``max``/``count`` inside one aggregate, so
    the table is read once whatever the number of checks. Returns one row per
    case: ``(case_id, result, max_date, sla_minutes, total_rows)``.
    """
    clock = as_of or now_utc()
    aggs = []
    for i, case in enumerate(cases):
        mask = passes(case.where)
        aggs.append(F.max(F.when(mask, as_timestamp(case.column))).alias(f"m{i}"))
        aggs.append(F.count_if(mask).alias(f"n{i}"))
    if cases and not any(text_is_blank(case.where) for case in cases):
        # No case needs the other rows, so the scan can skip them.
        df = df.where(reduce(or_, (passes(case.where) for case in cases)))
    wide = df.agg(*aggs)
    per_case = F.array(
        *[
            F.struct(
                F.lit(case.case_id).alias("case_id"),
                freshness_verdict(F.col(f"m{i}"), sla_floor(clock, case.sla_minutes)).alias("result"),
                F.col(f"m{i}").alias("max_date"),
                F.lit(case.sla_minutes).cast("long").alias("sla_minutes"),
                F.col(f"n{i}").alias("total_rows"),
            )
            for i, case in enumerate(cases)
        ]
    )
    return wide.select(F.inline(per_case))


def freshness_by(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    sla_minutes: int,
    where: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Freshness evaluated separately for every group (e.g. every store).

    A grouped aggregate with map-side partial aggregation, so a group that
    holds a large share of the rows does not concentrate work in one task.
    """
    clock = as_of or now_utc()
    rows = df if text_is_blank(where) else df.where(F.expr(where))
    agg = rows.groupBy(*group_cols).agg(
        F.max(as_timestamp(column)).alias("max_date"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return agg.select(
        *group_cols,
        freshness_verdict(F.col("max_date"), sla_floor(clock, sla_minutes)).alias("result"),
        "max_date",
        F.lit(sla_minutes).cast("long").alias("sla_minutes"),
        "total_rows",
    )


def freshness_backfill(
    spark: SparkSession,
    df: DataFrame,
    column: str,
    sla_minutes: int,
    start: datetime,
    end: datetime,
    step_minutes: int = 60,
) -> DataFrame:
    """Replay freshness at every instant ``start, start+step, ..., end``.

    At instant ``h`` the check sees only rows with ``column <= h`` (what was
    loaded by then). Each row is assigned to the first instant at or after its
    timestamp, counted once per instant bucket, and the per-instant counts and
    maxima are accumulated over the grid of instants. The grid is sized by the
    requested period, not by the data. Returns
    ``(as_of, result, max_date, total_rows)``.
    """
    step_us = step_minutes * 60_000_000
    start_us = int(start.timestamp() * 1_000_000)
    end_us = int(end.timestamp() * 1_000_000)
    n_instants = (end_us - start_us) // step_us + 1
    ts = as_timestamp(column)
    us = F.unix_micros(ts)
    # Index of the first grid instant >= the row's timestamp.
    idx = F.greatest(F.lit(0), F.ceil((us - F.lit(start_us)) / F.lit(step_us)).cast("long"))
    buckets = (
        df.select(ts.alias("t"), idx.alias("i"))
        .where(F.col("t").isNotNull() & (F.col("i") < n_instants))
        .groupBy("i")
        .agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("m"))
    )
    grid = spark.range(0, n_instants).withColumnRenamed("id", "i")
    running = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = grid.join(buckets, "i", "left").select(
        F.timestamp_micros(F.lit(start_us) + F.col("i") * F.lit(step_us)).alias("as_of"),
        F.max("m").over(running).alias("max_date"),
        F.coalesce(F.sum("n").over(running), F.lit(0)).cast("long").alias("total_rows"),
    )
    return acc.select(
        "as_of",
        freshness_verdict(F.col("max_date"), sla_floor(F.col("as_of"), sla_minutes)).alias("result"),
        "max_date",
        "total_rows",
    )
