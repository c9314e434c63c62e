"""Checks over the shared tables (events, orders, lineitem,
documents, labels): fixed case lists evaluated by the library operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.consistency import check_consistency
from vigil.operators.freshness import FreshnessCase, freshness_cases
from vigil.operators.reconcile import reconcile_keys, reconcile_summary
from vigil.operators.uniqueness import check_uniqueness
from vigil.session import use_utc, utc
from vigil.sources.tables import read_table

# Clock of the shared-table cases.
CASES_CLOCK = utc(2024, 1, 31)

FRESHNESS_CASES = [
    FreshnessCase("F1", "ts", 3),
    FreshnessCase("F2", "ts", 2),
    FreshnessCase("F3", "ts", 30, "event_type = 'error'"),
    FreshnessCase("F4", "ts", 60, "event_type = 'none'"),
]


def events_freshness_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness of events.ts in four cases (SLA 3, 2, 30 on errors only, 60 on
    a type that never occurs) in one scan, clock 2024-01-31 UTC."""
    use_utc(spark)
    events = read_table(spark, tables_dir, "events")
    out = freshness_cases(events, FRESHNESS_CASES, CASES_CLOCK)
    return out.select(F.col("case_id").alias("check_id"), "result", "max_date", "total_rows")


UNIQUENESS_CASES = [
    ("U1", "orders", "o_orderkey"),
    ("U2", "lineitem", "l_orderkey, l_linenumber"),
    ("U3", "documents", "text"),
    ("U4", "events", "user_id, event_type"),
]


def shared_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of the natural keys of four shared tables."""
    use_utc(spark)
    parts = [
        check_uniqueness(read_table(spark, tables_dir, table), keys).select(
            F.lit(cid).alias("check_id"), "result", "duplicate_keys", "total_rows"
        )
        for cid, table, keys in UNIQUENESS_CASES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SOURCE_METRICS = {
    "n_orders": "count(*)",
    "amount": "sum(CAST(o_totalprice AS decimal(18,2)))",
}
TARGET_METRICS = {
    "n_orders": "count(DISTINCT l_orderkey)",
    "amount": "sum(CAST(l_extendedprice AS decimal(18,2)))",
}
CONSISTENCY_CASES = [
    ("C1", ["n_orders"], 0.05),
    ("C2", ["n_orders"], None),
    ("C3", ["n_orders", "amount"], 0.05),
    ("C4", ["n_orders", "amount"], 0.2),
]


def orders_lineitem_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and amount of orders against lineitem under four
    tolerances; ``max_rel_diff`` is the largest relative difference."""
    use_utc(spark)
    orders = read_table(spark, tables_dir, "orders")
    lineitem = read_table(spark, tables_dir, "lineitem")
    parts = []
    for cid, names, threshold in CONSISTENCY_CASES:
        source = orders.selectExpr(*[f"{SOURCE_METRICS[n]} AS {n}" for n in names])
        target = lineitem.selectExpr(*[f"{TARGET_METRICS[n]} AS {n}" for n in names])
        verdict = check_consistency(source, target, threshold)
        parts.append(
            verdict.select(
                F.lit(cid).alias("check_id"),
                "result",
                "n_metrics",
                F.array_max(F.transform(F.map_values("metrics"), lambda v: v["rel_diff"])).alias("max_rel_diff"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RECONCILE_PAIRS = [
    ("orders_lineitem", "orders", "o_orderkey", "lineitem", "l_orderkey"),
    ("documents_labels", "documents", "doc_id", "labels", "doc_id"),
]


def shared_key_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key reconciliation of orders against lineitem and of documents against
    labels, as verdicts with one-sided counts."""
    use_utc(spark)
    parts = []
    for pair, st, sk, tt, tk in RECONCILE_PAIRS:
        source = read_table(spark, tables_dir, st).select(F.col(sk).alias("k"))
        target = read_table(spark, tables_dir, tt).select(F.col(tk).alias("k"))
        summary = reconcile_summary(reconcile_keys(source, target, ["k"]))
        parts.append(summary.select(F.lit(pair).alias("pair"), "result", "source_only", "target_only"))
    return parts[0].unionByName(parts[1])
