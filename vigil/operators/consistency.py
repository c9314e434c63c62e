"""Consistency: do the named metrics of two queries agree within a tolerance?

Each side is a one-row result whose columns are named numbers (metrics).
Metrics pair by lower-cased name; a name on one side only, or a pair with a
NULL value, is not compared. Values are taken as ``decimal(38, scale)``, the
difference is exact in decimal, and the relative difference (relative to the
source) is computed in double and rounded to 12 places.

A side with more than one row, or a NaN, infinite or non-numeric metric, is
an error: the returned DataFrame raises when it is evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import KO, OK, rel_diff

# Tolerance used when a definition omits the threshold, and the one that
# replaces a NULL, zero or negative threshold.
DEFAULT_THRESHOLD = 0.05
FALLBACK_THRESHOLD = 0.01

_OMITTED = object()


def effective_threshold(threshold=_OMITTED) -> float:
    """Omitted means 0.05; NULL, zero or negative means 0.01."""
    if threshold is _OMITTED:
        return DEFAULT_THRESHOLD
    if threshold is None or threshold <= 0:
        return FALLBACK_THRESHOLD
    return float(threshold)


def _checked_value(name: str, dtype: T.DataType, scale: int) -> Column:
    dec = T.DecimalType(38, scale)
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        value = F.when(bad, F.raise_error(F.lit(f"metric {name} is NaN or infinite"))).otherwise(c)
        converted = value.try_cast(dec)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        converted = c.try_cast(dec)
    elif isinstance(dtype, T.StringType):
        converted = F.trim(c).try_cast(dec)
    else:
        raise TypeError(f"metric {name} has non-numeric type {dtype.simpleString()}")
    ok = c.isNull() | converted.isNotNull()
    return F.when(ok, converted).otherwise(
        F.raise_error(F.lit(f"metric {name} is not a number representable as decimal(38,{scale})"))
    ).cast(dec)


def metric_rows(side: DataFrame, scale: int = 6) -> DataFrame:
    """``(metric, value)`` rows of a one-row metrics result.

    The side is first reduced to one row with a global aggregate (``first`` of
    every column plus a row count), which raises if the side had more than one
    row and yields NULL metrics, hence no rows, when it had none.
    """
    names = side.columns
    one = side.agg(
        *[F.first(F.col(f"`{n}`")).alias(n) for n in names],
        F.count(F.lit(1)).alias("__rows"),
    )
    guard = F.when(F.col("__rows") > 1, F.raise_error(F.lit("metrics query returned more than one row")))
    typed = {f.name: f.dataType for f in side.schema.fields}
    values = one.select(
        guard.alias("__guard"),
        *[_checked_value(n, typed[n], scale).alias(f"v{i}") for i, n in enumerate(names)],
    )
    if not names:
        empty = values.select(
            F.lit(None).cast("string").alias("metric"), F.lit(None).cast(T.DecimalType(38, scale)).alias("value")
        )
        return empty.where(F.lit(False))
    entries = F.array(
        *[F.struct(F.lit(n.lower()).alias("metric"), F.col(f"v{i}").alias("value")) for i, n in enumerate(names)]
    )
    return values.select("__guard", F.inline(entries)).where(
        F.col("value").isNotNull() & F.col("__guard").isNull()
    ).select("metric", "value")


def compare_metrics(source: DataFrame, target: DataFrame, scale: int = 6) -> DataFrame:
    """``(metric, source_value, target_value, rel_diff)`` per paired metric."""
    s = metric_rows(source, scale).withColumnRenamed("value", "source_value")
    t = metric_rows(target, scale).withColumnRenamed("value", "target_value")
    pairs = s.join(t, "metric", "inner")
    return pairs.select(
        "metric",
        "source_value",
        "target_value",
        rel_diff(F.col("source_value"), F.col("target_value")).alias("rel_diff"),
    )


def consistency_verdict(pairs: DataFrame, threshold: float, group_cols: list[str] | None = None) -> DataFrame:
    """Aggregate compared metrics into ``(result, n_metrics, metrics)``.

    KO when some ``rel_diff`` is strictly above ``threshold``; with nothing to
    compare the check passes (``n_metrics`` = 0 shows it). ``metrics`` maps each
    metric to its values, passing metrics included.
    """
    group_cols = group_cols or []
    entry = F.struct(
        F.col("metric"),
        F.struct("source_value", "target_value", "rel_diff").alias("v"),
    )
    grouped = pairs.groupBy(*group_cols) if group_cols else pairs.groupBy()
    agg = grouped.agg(
        F.coalesce(F.bool_or(F.col("rel_diff") > F.lit(threshold)), F.lit(False)).alias("failed"),
        F.count(F.lit(1)).alias("n_metrics"),
        F.map_from_entries(F.collect_list(entry)).alias("metrics"),
    )
    return agg.select(
        *group_cols,
        F.when(F.col("failed"), F.lit(KO)).otherwise(F.lit(OK)).alias("result"),
        F.col("n_metrics").cast("long").alias("n_metrics"),
        "metrics",
    )


def check_consistency(source: DataFrame, target: DataFrame, threshold=_OMITTED, scale: int = 6) -> DataFrame:
    """One row ``(result, n_metrics, metrics)``; see :func:`consistency_verdict`."""
    return consistency_verdict(compare_metrics(source, target, scale), effective_threshold(threshold))


def wrap_query(sql_text: str) -> str:
    """Stored metric queries run as a subquery, so a stray statement that is
    not a query (an INSERT, a DROP) is a syntax error instead of being run."""
    return f"SELECT * FROM (\n{sql_text}\n) AS metrics_query"
