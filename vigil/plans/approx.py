"""Approximate screens of the landing tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import key_struct, passes
from vigil.operators.approx import approx_distinct_keys, approx_key_tuples, delay_quantiles, heavy_hitters
from vigil.operators.definitions import is_active
from vigil.plans.definitions import validated_definitions
from vigil.session import use_utc
from vigil.sources.schemas import UNIQUENESS
from vigil.sources.tables import LANDING_TABLES, read_table


def landed_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct order ids and share of rows repeating a key."""
    use_utc(spark)
    return approx_distinct_keys(read_table(spark, tables_dir, "landed_orders"), "order_id")


def heavy_customers(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least 1% of landed rows."""
    use_utc(spark)
    out = heavy_hitters(read_table(spark, tables_dir, "landed_orders"), "customer_ref", min_share)
    return out.select("customer_ref", F.col("n_est").cast("long").alias("n_est"))


def load_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: p50, p95 and p99 of the delay between order time and landing."""
    use_utc(spark)
    return delay_quantiles(read_table(spark, tables_dir, "landed_orders"), "store_code", "loaded_at", "order_ts")


_SCREEN = T.StructType(
    [
        T.StructField("check_id", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("distinct_keys_est", T.DoubleType()),
        T.StructField("likely_unique", T.BooleanType()),
    ]
)


def _resolves(rows: DataFrame, keys: str, where: str | None) -> bool:
    """Whether the key and filter expressions fit the table."""
    try:
        rows.select(key_struct(keys), passes(where)).schema
    except (AnalysisException, ParseException):
        return False
    return True


def uniqueness_screen(spark: SparkSession, tables_dir: str, unique_share: float = 0.99) -> DataFrame:
    """Approximate distinct count of every valid, active uniqueness key on a
    landing table, one scan per table, before running the exact checks.
    ``likely_unique`` when the estimate reaches 99% of the rows checked."""
    use_utc(spark)
    defs = validated_definitions(spark, tables_dir).where(
        F.col("reason").isNull()
        & is_active()
        & (F.col("check_type") == UNIQUENESS)
        & (F.col("target_schema") == "landing")
        & F.col("target_table").isin(*LANDING_TABLES)
    )
    per_table = defaultdict(list)
    for r in defs.select("check_id", "target_table", "columns_key", "where_clause").collect():
        per_table[r.target_table].append((r.check_id, r.columns_key, r.where_clause))
    # Definitions sharing a key list and filter share one sketch.
    parts, owners = [], []
    for table, cases in per_table.items():
        rows = read_table(spark, tables_dir, table)
        distinct = [kw for kw in sorted({c[1:] for c in cases}, key=repr) if _resolves(rows, *kw)]
        index = {kw: f"{table}:{i}" for i, kw in enumerate(distinct)}
        # A check whose columns don't exist is listed without estimates.
        owners.extend((cid, index.get((keys, where))) for cid, keys, where in cases)
        if distinct:
            parts.append(approx_key_tuples(rows, [(index[kw], *kw) for kw in distinct]))
    if not parts:
        return spark.createDataFrame([], _SCREEN)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    owner = spark.createDataFrame(owners, "check_id string, case_id string")
    out = owner.join(out, "case_id", "left")
    return out.select(
        "check_id",
        "total_rows",
        "distinct_keys_est",
        (F.col("distinct_keys_est") >= F.col("total_rows") * unique_share).alias("likely_unique"),
    )
