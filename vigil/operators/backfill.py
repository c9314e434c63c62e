"""Verdicts that checks would have had at past instants.

At each instant a check sees the rows loaded by then and takes it for its clock.
Rows are counted once, at the first instant that sees them, and each key once
more, at the instant that sees its second row. Adding these counts up over the
instants gives every verdict, so a long history costs one pass and not one for
each instant.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import KO, OK, as_timestamp, freshness_verdict, passes, sla_floor
from vigil.operators.freshness import FreshnessCase
from vigil.operators.keys import CASE, KEY, KeyCase, keyed_rows


def _so_far() -> Window:
    """A case's instants up to the current one."""
    return Window.partitionBy(CASE).orderBy("instant").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _first_seen(df: DataFrame, loaded_at: str, instants: Sequence[datetime]) -> DataFrame:
    """``df`` with ``instant``, the position of the first of the ascending
    ``instants`` that sees the row; without rows that none sees."""
    clocks = F.array(*[F.lit(i) for i in instants])
    later = F.size(F.filter(clocks, lambda clock: clock >= F.col(loaded_at)))
    return df.where(F.col(loaded_at) <= F.lit(instants[-1])).withColumn("instant", F.lit(len(instants)) - later)


def _grid(df: DataFrame, cases: int, instants: Sequence[datetime]) -> DataFrame:
    """One row for each case and instant."""
    spark = df.sparkSession
    clocks = spark.createDataFrame(list(enumerate(instants)), "instant int, as_of timestamp")
    return clocks.select(F.explode(F.sequence(F.lit(0), F.lit(cases - 1))).alias(CASE), "instant", "as_of")


def backfill_freshness(df: DataFrame, cases: Sequence[FreshnessCase], loaded_at: str, instants: Sequence[datetime]) -> DataFrame:
    """``(case, as_of, result, max_date, total_rows)`` of each case at each instant."""
    seen = _first_seen(df, loaded_at, instants)
    entries = []
    for i, case in enumerate(cases):
        part = F.struct(F.lit(i).alias(CASE), as_timestamp(case.column).alias("date"))
        entries.append(F.when(passes(case.where), part))
    rows = seen.select("instant", F.inline(F.filter(F.array(*entries), lambda entry: entry.isNotNull())))
    counts = rows.groupBy(CASE, "instant").agg(F.max("date").alias("date"), F.count(F.lit(1)).alias("n"))
    limits = df.sparkSession.createDataFrame([(i, c.sla_minutes) for i, c in enumerate(cases)], f"{CASE} int, sla long")
    found = _grid(df, len(cases), instants).join(counts, [CASE, "instant"], "left").select(
        CASE, "as_of", F.max("date").over(_so_far()).alias("max_date"),
        F.coalesce(F.sum("n").over(_so_far()), F.lit(0)).alias("total_rows"),
    )
    verdict = freshness_verdict(F.col("max_date"), sla_floor(F.col("as_of"), F.col("sla")))
    return found.join(limits, CASE).select(CASE, "as_of", verdict.alias("result"), "max_date", "total_rows")


def backfill_uniqueness(df: DataFrame, cases: Sequence[KeyCase], loaded_at: str, instants: Sequence[datetime]) -> DataFrame:
    """``(case, as_of, result, duplicate_keys, total_rows)`` of each case at each
    instant."""
    seen = _first_seen(df, loaded_at, instants)
    counts = keyed_rows(seen, cases, F.col("instant")).groupBy(CASE, KEY, "instant").agg(F.count(F.lit(1)).alias("n"))
    # A key has at most one entry for each instant.
    steps = F.array_sort(F.collect_list(F.struct("instant", "n")))
    keys = counts.groupBy(CASE, KEY).agg(steps.alias("steps"))
    second = F.when(F.col("steps")[0]["n"] > 1, F.col("steps")[0]["instant"]).otherwise(F.get("steps", F.lit(1))["instant"])
    changes = F.transform("steps", lambda s: F.struct(s["instant"], s["n"], (s["instant"] == second).cast("int").alias("repeated")))
    sums = keys.select(CASE, F.inline(changes)).groupBy(CASE, "instant").agg(
        F.sum("n").alias("n"), F.sum(F.coalesce("repeated", F.lit(0))).alias("repeated")
    )
    found = _grid(df, len(cases), instants).join(sums, [CASE, "instant"], "left").select(
        CASE, "as_of", F.coalesce(F.sum("repeated").over(_so_far()), F.lit(0)).alias("duplicate_keys"),
        F.coalesce(F.sum("n").over(_so_far()), F.lit(0)).alias("total_rows"),
    )
    result = F.when(F.col("duplicate_keys") == 0, OK).otherwise(KO)
    return found.select(CASE, "as_of", result.alias("result"), "duplicate_keys", "total_rows")
