"""Cheap screens with bounded error, for tables too large to check exactly
on every run. All use Spark's built-in sketches (HyperLogLog, frequent
items, approximate percentiles), which aggregate partially per partition.

The HyperLogLog sketches are DataSketches ``hll_sketch_agg``: its buffer is
one binary object, so a query holding many sketches stays cheap to plan and
compile, unlike ``approx_count_distinct`` at tight error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import key_struct, minutes_between, passes

# log2 of the HyperLogLog sketch size (DataSketches): 2^16 registers give a
# relative standard error near 0.4%, far inside a 5% bound, in a fixed 64 KiB
# per group whatever the data size.
HLL_LG_K = 16
# Accuracy of approximate percentiles: rank error about 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """``(total_rows, distinct_keys_est, repeat_share_est)`` for a key column."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), HLL_LG_K)).cast("double").alias("distinct_keys_est"),
    )
    return agg.withColumn("repeat_share_est", 1 - F.try_divide("distinct_keys_est", "total_rows"))


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all rows.

    Candidates come from Spark's frequent-items sketch run with half the
    threshold, which returns every value above it (and some below); there are
    at most ``2 / min_share`` of them, a bound that does not grow with the
    data. Only the candidates are then counted exactly, in one more scan with
    an ``IN`` filter, and kept when their exact share reaches ``min_share``.
    Returns ``(value, n_est)``; NULL is never reported.
    """
    found = df.stat.freqItems([column], min_share / 2).first()[0]
    candidates = [v for v in found if v is not None]
    total = df.agg(F.count(F.lit(1))).scalar()
    if not candidates:
        return df.select(F.col(column), F.lit(0).cast("long").alias("n_est")).where(F.lit(False))
    counted = df.where(F.col(column).isin(candidates)).groupBy(column).agg(F.count(F.lit(1)).alias("n_est"))
    return counted.where(F.col("n_est") >= total * F.lit(min_share))


def delay_quantiles(
    df: DataFrame, group: str, later: str, earlier: str, quantiles: Sequence[float] = (0.5, 0.95, 0.99)
) -> DataFrame:
    """Per group: exact count and approximate quantiles of ``later - earlier``
    in minutes; rows with either time NULL are left out."""
    delay = minutes_between(F.col(later), F.col(earlier))
    rows = df.where(F.col(later).isNotNull() & F.col(earlier).isNotNull())
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(delay, list(quantiles), PERCENTILE_ACCURACY).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(group, "n_rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_key_tuples(df: DataFrame, cases: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Estimated distinct key tuples for several (case_id, keys, where) on one
    table in one scan: ``(case_id, total_rows, distinct_keys_est)``.

    Each key tuple is hashed to 64 bits before the sketch, so tuples of any
    column types share one sketch type. The hash also covers which fields are
    NULL, so NULLs count as their own values and (NULL, x) differs from
    (x, NULL).
    """
    aggs = []
    for i, (_, keys, where) in enumerate(cases):
        mask = passes(where)
        k = key_struct(keys)
        fields = df.select(k.alias("k")).schema["k"].dataType.names
        nulls = F.array(*[k.getField(f).isNull() for f in fields])
        tuple_hash = F.xxhash64(k, nulls)
        aggs.append(F.count_if(mask).alias(f"t{i}"))
        sketch = F.hll_sketch_agg(F.when(mask, tuple_hash), HLL_LG_K)
        aggs.append(F.hll_sketch_estimate(sketch).alias(f"d{i}"))
    wide = df.agg(*aggs)
    per_case = F.array(
        *[
            F.struct(
                F.lit(cid).alias("case_id"),
                F.col(f"t{i}").alias("total_rows"),
                F.col(f"d{i}").cast("double").alias("distinct_keys_est"),
            )
            for i, (cid, _, _) in enumerate(cases)
        ]
    )
    return wide.select(F.inline(per_case))
