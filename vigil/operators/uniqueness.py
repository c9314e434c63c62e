"""Uniqueness: does any key occur on more than one row?

The reported number is the count of distinct key values that repeat (values
``a, a, a`` give 1), not the surplus rows. NULL key fields group together, so
two NULL keys are a duplicate. Keys are comma-separated expressions parsed by
Spark. Every form is a grouped count with map-side partial aggregation, which
absorbs hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.columns import KO, OK, key_struct, text_is_blank

_KEY = "__key"


def _filtered(df: DataFrame, where: str | None) -> DataFrame:
    return df if text_is_blank(where) else df.where(F.expr(where))


def key_counts(df: DataFrame, keys: str, where: str | None = None) -> DataFrame:
    """``(__key struct, n)``: row count of every distinct key tuple."""
    return _filtered(df, where).groupBy(key_struct(keys).alias(_KEY)).agg(F.count(F.lit(1)).alias("n"))


def duplicate_keys(df: DataFrame, keys: str, where: str | None = None) -> DataFrame:
    """One row per key value on more than one row: ``(*key fields, n)``."""
    return key_counts(df, keys, where).where(F.col("n") > 1).select(f"{_KEY}.*", "n")


def _verdict(dups, total, keys: str):
    return [
        F.when(dups == 0, F.lit(OK)).otherwise(F.lit(KO)).alias("result"),
        dups.alias("duplicate_keys"),
        F.lit(keys).alias("key_columns"),
        total.alias("total_rows"),
    ]


def check_uniqueness(df: DataFrame, keys: str, where: str | None = None) -> DataFrame:
    """One row ``(result, duplicate_keys, key_columns, total_rows)``.

    A single scan: the total is the sum of the per-key counts, so the table is
    not read a second time. An empty input passes.
    """
    counts = key_counts(df, keys, where)
    agg = counts.agg(
        F.count_if(F.col("n") > 1).alias("d"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("t"),
    )
    return agg.select(*_verdict(F.col("d"), F.col("t"), keys))


@dataclass(frozen=True)
class UniquenessCase:
    """One uniqueness check among several evaluated over the same table."""

    case_id: str
    keys: str
    where: str | None = None


def uniqueness_cases(spark: SparkSession, df: DataFrame, cases: Sequence[UniquenessCase]) -> DataFrame:
    """Evaluate several candidate keys (each with its own filter) in one job.

    Each case is its own typed, exact grouped count; the cases are unioned
    into one plan, so Spark runs their scans and shuffles as parallel stages
    of a single job. Returns one row per case:
    ``(case_id, result, duplicate_keys, key_columns, total_rows)``.

    (A single GROUPING SETS aggregate would scan once, but it replicates
    every row once per case into one hash aggregate; with near-unique keys
    that aggregate overflows memory and is several times slower.)
    """
    parts = [
        check_uniqueness(df, c.keys, c.where).select(F.lit(c.case_id).alias("case_id"), "*") for c in cases
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_duplicate_keys(df: DataFrame, keys: str, k: int = 20, where: str | None = None) -> DataFrame:
    """The ``k`` most repeated keys, by count descending then key ascending.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by a
    merge, so only ``k`` rows per partition move.
    """
    dups = key_counts(df, keys, where).where(F.col("n") > 1)
    top = dups.orderBy(F.col("n").desc(), F.col(_KEY).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(_KEY).asc()))
    return top.select(rank.cast("int").alias("rank"), f"{_KEY}.*", "n")


def cumulative_uniqueness(df: DataFrame, keys: str, step_col: str) -> DataFrame:
    """Replay the uniqueness check after each value of ``step_col`` in turn.

    For every step ``b`` (ascending), the check covers all rows with
    ``step_col <= b``. A key becomes a duplicate at the step where its running
    row count first reaches 2. Work is pre-aggregated per (key, step) before
    the per-key ordering, so a hot key carries one row per step, not per row.
    Returns ``(step, result, duplicate_keys, new_duplicate_keys, total_rows)``.
    """
    per_key_step = df.groupBy(key_struct(keys).alias(_KEY), F.col(step_col).alias("step")).agg(
        F.count(F.lit(1)).alias("n")
    )
    by_key = Window.partitionBy(_KEY).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_key_step.withColumn("cum", F.sum("n").over(by_key))
    became_dup = (F.col("cum") >= 2) & ((F.col("cum") - F.col("n")) < 2)
    steps = running.groupBy("step").agg(F.count_if(became_dup).alias("new_dups"), F.sum("n").alias("rows"))
    # One row per step: the ordering window below is sized by the number of
    # steps (load batches), not by the number of rows.
    order = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = steps.select(
        "step",
        F.sum("new_dups").over(order).cast("long").alias("duplicate_keys"),
        F.col("new_dups").cast("long").alias("new_duplicate_keys"),
        F.sum("rows").over(order).cast("long").alias("total_rows"),
    )
    return acc.select(
        "step",
        F.when(F.col("duplicate_keys") == 0, F.lit(OK)).otherwise(F.lit(KO)).alias("result"),
        "duplicate_keys",
        "new_duplicate_keys",
        "total_rows",
    )
