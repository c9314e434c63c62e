"""Finding where two keyed tables differ without joining all of them.

Each side sums up the digests of its rows for ranges of keys. These sums don't
depend on the order of rows, and only ranges whose sums differ are compared key by
key. Equal ranges move one row each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.keys import columns_digest

RANGE = "range_start"


def range_start(key: str, width: int) -> Column:
    """The multiple of ``width`` at or below an integer key."""
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def differing_ranges(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str], width: int) -> DataFrame:
    """``(range_start)`` of the ranges in which the tables differ in a key or in
    one of ``columns``. Keys are unique within each table."""

    def sums(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(range_start(key, width).alias(RANGE), columns_digest(df, [key, *columns]).alias("d"))
        found = rows.groupBy(RANGE).agg(F.count(F.lit(1)).alias("n"), F.bit_xor("d.a").alias("a"), F.bit_xor("d.b").alias("b"))
        return found.select(RANGE, F.struct("n", "a", "b").alias(name))

    both = sums(source, "s").join(sums(target, "t"), RANGE, "full_outer")
    return both.where(~F.col("s").eqNullSafe(F.col("t"))).select(RANGE)


def count_differences(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str], width: int) -> DataFrame:
    """``(range_start, source_only, target_only, changed)`` for the ranges in which
    the tables differ, by a comparison of every key."""

    def keyed(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, columns_digest(df, columns).alias(name))

    both = keyed(source, "s").join(keyed(target, "t"), key, "full_outer").groupBy(range_start(key, width).alias(RANGE))
    counts = both.agg(
        F.count_if(F.col("t").isNull()).alias("source_only"),
        F.count_if(F.col("s").isNull()).alias("target_only"),
        F.count_if(F.col("s") != F.col("t")).alias("changed"),
    )
    return counts.where("source_only + target_only + changed > 0")
