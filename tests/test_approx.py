"""Approximate screens stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vigil.plans import approx
from vigil.sources.tables import read_table


def test_distinct_estimate_within_five_percent(spark, data_dir):
    for sf in ("sf0.01", "sf0.1", "odd"):
        tables = f"{data_dir}/{sf}"
        row = approx.landed_distinct_orders(spark, tables).first()
        landed = read_table(spark, tables, "landed_orders")
        exact = landed.where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
        assert row.total_rows == landed.count()
        assert abs(row.distinct_keys_est - exact) <= 0.05 * exact


def test_heavy_customers_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    landed = read_table(spark, tables, "landed_orders")
    total = landed.count()
    exact = {r.customer_ref: r["count"] for r in landed.groupBy("customer_ref").count().collect() if r.customer_ref}
    got = {r.customer_ref: r.n_est for r in approx.heavy_customers(spark, tables).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[c] >= 0.005 * total for c in got)
    assert all(abs(n - exact[c]) <= 0.0025 * total for c, n in got.items())


def test_quantile_ranks_within_one_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    landed = read_table(spark, tables, "landed_orders").where(F.col("order_ts").isNotNull())
    delay = ((F.unix_micros("loaded_at") - F.unix_micros("order_ts")) / 60_000_000.0).alias("d")
    per_store = {}
    for r in landed.select("store_code", delay).collect():
        per_store.setdefault(r.store_code, []).append(r.d)
    for r in approx.load_delay_quantiles(spark, tables).collect():
        values = sorted(per_store[r.store_code])
        n = len(values)
        assert r.n_rows == n
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_uniqueness_screen_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = approx.uniqueness_screen(spark, tables).collect()
    assert rows
    from vigil.plans.definitions import validated_definitions

    defs = {r.check_id: r for r in validated_definitions(spark, tables).collect()}
    for r in rows:
        d = defs[r.check_id]
        df = read_table(spark, tables, d.target_table)
        if d.where_clause:
            df = df.where(d.where_clause)
        exact = df.selectExpr(f"struct({d.columns_key}) AS k").distinct().count()
        assert r.total_rows == df.count()
        assert abs(r.distinct_keys_est - exact) <= 0.05 * exact
