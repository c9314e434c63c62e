"""Key reconciliation: null-safe set semantics, iterations and parameters."""

from __future__ import annotations

from vigil.operators.reconcile import reconcile_keys, reconcile_queries, reconcile_summary


def test_one_sided_keys_are_null_safe_sets(spark):
    s = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, j string")
    t = spark.createDataFrame([(2, None), (4, "d"), (4, "d")], "k int, j string")
    got = sorted((r.k, r.j, r.side) for r in reconcile_keys(s, t, ["k", "j"]).collect())
    assert got == [(1, "a", "source_only"), (3, "c", "source_only"), (4, "d", "target_only")]
    summary = reconcile_summary(reconcile_keys(s, t, ["k", "j"])).first()
    assert (summary.iteration, summary.result, summary.source_only, summary.target_only) == (0, "KO", 2, 1)


def test_iterations_and_empty_iterations(spark):
    s = spark.createDataFrame([(1, 10), (2, 20)], "day int, k int")
    t = spark.createDataFrame([(1, 10), (2, 21)], "day int, k int")
    days = spark.createDataFrame([(1,), (2,), (3,)], "day int")
    got = sorted(tuple(r) for r in reconcile_summary(reconcile_keys(s, t, ["k"], "day"), days).collect())
    assert got == [(1, "OK", 0, 0), (2, "KO", 1, 1), (3, "OK", 0, 0)]


def test_parameters_are_bound_not_spliced(spark):
    spark.createDataFrame([(1, "x"), (2, "y"), (3, "x")], "k int, g string").createOrReplaceTempView("rec_src")
    spark.createDataFrame([(1, "x"), (2, "y")], "k int, g string").createOrReplaceTempView("rec_tgt")
    out = reconcile_queries(
        spark,
        "SELECT k FROM rec_src WHERE g = :g",
        "SELECT k FROM rec_tgt WHERE g = :g",
        ["k"],
        [{"g": "x"}, {"g": "y"}, {"g": "' OR 1=1 --"}],
    )
    assert sorted(tuple(r) for r in out.collect()) == [(0, 3, "source_only")]
