"""Key reconciliation: which keys exist on one side only?

Keys compare as sets (repeats count once) with NULL equal to NULL. Both sides
are reduced to distinct keys and matched with one full outer join; keys are
encoded so that the distinct and the join shuffle on the same columns, and
each side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import KO, OK

SOURCE_ONLY, TARGET_ONLY = "source_only", "target_only"


def _encoded(df: DataFrame, cols: Sequence[str], prefix: str) -> list:
    """Null-safe equality as plain equality: each key column becomes its
    value with NULL replaced by the type's zero, plus a NULL flag. Both the
    distinct and the join then partition on the same columns, so the join
    reuses the distinct's shuffle."""
    out = []
    for c in cols:
        kind = df.schema[c].dataType
        if kind.typeName() in _ZERO:
            value = F.coalesce(F.col(c), F.lit(_ZERO[kind.typeName()]).cast(kind))
        else:  # nested values keep their NULL, which the join then compares
            value = F.col(c)
        out += [value.alias(f"{prefix}v_{c}"), F.col(c).isNull().alias(f"{prefix}n_{c}")]
    return out


# Stand-ins for NULL per type in the encoded keys (any value works: the NULL
# flag keeps NULL apart from a real value).
_ZERO = {
    "long": 0, "integer": 0, "short": 0, "byte": 0, "double": 0.0, "float": 0.0, "decimal": 0,
    "string": "", "boolean": False, "date": "1970-01-01", "timestamp": "1970-01-01 00:00:00",
    "timestamp_ntz": "1970-01-01 00:00:00", "binary": bytearray(),
}


def _one_sided(source: DataFrame, target: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    cols = [*by, *keys]
    s = source.select(*_encoded(source, cols, "s")).distinct().withColumn("__s", F.lit(True))
    t = target.select(*_encoded(target, cols, "t")).distinct().withColumn("__t", F.lit(True))
    cond = None
    for c in cols:
        for kind in ("v", "n"):
            left, right = s[f"s{kind}_{c}"], t[f"t{kind}_{c}"]
            nested = kind == "v" and source.schema[c].dataType.typeName() not in _ZERO
            eq = left.eqNullSafe(right) if nested else left == right
            cond = eq if cond is None else cond & eq
    j = s.join(t, cond, "full_outer")
    side = F.when(F.col("__t").isNull(), F.lit(SOURCE_ONLY)).when(F.col("__s").isNull(), F.lit(TARGET_ONLY))

    def decoded(c: str):
        v = F.when(F.col("__s"), F.col(f"sv_{c}")).otherwise(F.col(f"tv_{c}"))
        n = F.when(F.col("__s"), F.col(f"sn_{c}")).otherwise(F.col(f"tn_{c}"))
        return F.when(~n, v).alias(c)

    return j.select(*[decoded(c) for c in cols], side.alias("side")).where(F.col("side").isNotNull())


def reconcile_keys(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    iteration_col: str | None = None,
) -> DataFrame:
    """``(iteration, *keys, side)`` for every key present on exactly one side.

    Without ``iteration_col`` the comparison is a single iteration 0. With it,
    both sides carry an iteration column (for instance the day a row belongs
    to) and every iteration is reconciled separately inside the same join.
    """
    if iteration_col is None:
        out = _one_sided(source, target, keys, [])
        return out.select(F.lit(0).alias("iteration"), *keys, "side")
    out = _one_sided(source, target, keys, [iteration_col])
    return out.select(F.col(iteration_col).cast("int").alias("iteration"), *keys, "side")


def reconcile_summary(one_sided: DataFrame, iterations: DataFrame | None = None) -> DataFrame:
    """``(iteration, result, source_only, target_only)`` per iteration.

    ``iterations`` (a one-column DataFrame of iteration numbers) lists the
    iterations that must appear even when both sides are empty.
    """
    counts = one_sided.groupBy("iteration").agg(
        F.count_if(F.col("side") == SOURCE_ONLY).alias("source_only"),
        F.count_if(F.col("side") == TARGET_ONLY).alias("target_only"),
    )
    base = iterations if iterations is not None else one_sided.sparkSession.range(1).select(F.lit(0).alias("iteration"))
    joined = base.select(F.col(base.columns[0]).cast("int").alias("iteration")).join(counts, "iteration", "left")
    s = F.coalesce(F.col("source_only"), F.lit(0)).cast("long")
    t = F.coalesce(F.col("target_only"), F.lit(0)).cast("long")
    return joined.select(
        "iteration",
        F.when((s > 0) | (t > 0), F.lit(KO)).otherwise(F.lit(OK)).alias("result"),
        s.alias("source_only"),
        t.alias("target_only"),
    )


def reconcile_queries(
    spark: SparkSession,
    source_sql: str,
    target_sql: str,
    keys: Sequence[str],
    params: Sequence[Mapping[str, object]] | None = None,
) -> DataFrame:
    """Reconcile two SQL queries, once per parameter set.

    Each parameter set is bound to the ``:name`` markers of both queries with
    Spark's parameterized SQL, never spliced into the text. Iterations are
    numbered from 0 in the order given. For a parameter that only slices the
    data (a day, a region), prefer :func:`reconcile_keys` with an iteration
    column, which scans each table once for all iterations.
    """
    params = list(params) if params else [{}]
    parts = []
    for i, p in enumerate(params):
        s = spark.sql(source_sql, args=dict(p)) if p else spark.sql(source_sql)
        t = spark.sql(target_sql, args=dict(p)) if p else spark.sql(target_sql)
        parts.append(_one_sided(s, t, keys, []).select(F.lit(i).alias("iteration"), *keys, "side"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
