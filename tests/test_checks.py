"""Rules of the three checks on small hand-made tables, odd rows included."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vigil.operators.consistency import check_consistency, compare_metrics, effective_threshold
from vigil.operators.freshness import FreshnessCase, check_freshness, freshness_by, freshness_cases
from vigil.operators.uniqueness import UniquenessCase, check_uniqueness, duplicate_keys, uniqueness_cases
from vigil.session import utc

CLOCK = utc(2024, 1, 31)


def ts(s):
    return datetime.fromisoformat(s) if s else None


@pytest.mark.parametrize(
    "values, result, total",
    [
        (["2024-01-30 23:00:00"], "OK", 1),
        (["2024-01-30 22:59:59.999999"], "KO", 1),
        (["2024-02-01 00:00:00", None], "OK", 2),
        ([None, None], "KO", 2),
        ([], "KO", 0),
    ],
)
def test_freshness_boundaries(spark, values, result, total):
    df = spark.createDataFrame([(ts(v),) for v in values], "ts timestamp")
    row = check_freshness(df, "ts", 60, None, CLOCK).first()
    assert (row.result, row.total_rows, row.sla_minutes) == (result, total, 60)


def test_freshness_filter_blank_and_expression(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-30 23:30:00"), "a"), (ts("2024-01-20 00:00:00"), "b"), (None, "b"), (ts("2024-01-30 23:59:00"), None)],
        "ts timestamp, k string",
    )
    assert check_freshness(df, "ts", 60, " \t", CLOCK).first().total_rows == 4
    row = check_freshness(df, "ts", 60, "k = 'b'", CLOCK).first()
    assert (row.result, row.total_rows, row.max_date) == ("KO", 2, ts("2024-01-20 00:00:00"))
    row = check_freshness(df, "coalesce(ts, TIMESTAMP '2024-01-31 00:00:00')", 1, "k = 'b'", CLOCK).first()
    assert row.result == "OK"


def test_freshness_on_dates_and_ntz(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 30, 23, 30),)], "t timestamp_ntz").withColumn("d", F.to_date("t"))
    assert check_freshness(df, "t", 60, None, CLOCK).first().result == "OK"
    assert check_freshness(df, "d", 60, None, CLOCK).first().result == "KO"
    assert check_freshness(df, "d", 24 * 60, None, CLOCK).first().result == "OK"


def test_fused_freshness_equals_single_checks(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-30 23:30:00"), "a"), (ts("2024-01-30 22:00:00"), "b"), (None, None)], "ts timestamp, k string"
    )
    cases = [FreshnessCase("all", "ts", 60), FreshnessCase("b", "ts", 60, "k = 'b'"), FreshnessCase("none", "ts", 5, "k = 'z'")]
    fused = {r.case_id: (r.result, r.max_date, r.total_rows) for r in freshness_cases(df, cases, CLOCK).collect()}
    for c in cases:
        one = check_freshness(df, c.column, c.sla_minutes, c.where, CLOCK).first()
        assert fused[c.case_id] == (one.result, one.max_date, one.total_rows)


def test_freshness_by_group(spark):
    df = spark.createDataFrame([("s1", ts("2024-01-30 23:30:00")), ("s1", None), ("s2", ts("2024-01-01 00:00:00"))], "s string, ts timestamp")
    rows = {r.s: (r.result, r.total_rows) for r in freshness_by(df, ["s"], "ts", 60, None, CLOCK).collect()}
    assert rows == {"s1": ("OK", 2), "s2": ("KO", 1)}


UNIQ_ROWS = [("a", 1), ("a", 2), ("a", 3)]


@pytest.mark.parametrize(
    "rows, keys, result, dups, total",
    [
        (UNIQ_ROWS, "k", "KO", 1, 3),
        (UNIQ_ROWS, "k, j", "OK", 0, 3),
        ([(None, 1), (None, 1)], "k, j", "KO", 1, 2),
        ([(None, 1), ("a", 1)], "coalesce(k, 'a'), j", "KO", 1, 2),
        ([], "k", "OK", 0, 0),
    ],
)
def test_uniqueness_rules(spark, rows, keys, result, dups, total):
    df = spark.createDataFrame(rows, "k string, j int")
    row = check_uniqueness(df, keys).first()
    assert (row.result, row.duplicate_keys, row.key_columns, row.total_rows) == (result, dups, keys, total)
    assert duplicate_keys(df, keys).count() == dups


def test_uniqueness_filter_applies_to_total(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", 3)], "k string, j int")
    row = check_uniqueness(df, "k", "j > 1").first()
    assert (row.duplicate_keys, row.total_rows) == (1, 2)


def test_uniqueness_cases_equal_single_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", None), (None, 3)], "k string, j int")
    cases = [UniquenessCase("1", "k"), UniquenessCase("2", "k, j", "j IS NOT NULL"), UniquenessCase("3", "j", "k = 'zz'")]
    got = {r.case_id: (r.result, r.duplicate_keys, r.total_rows) for r in uniqueness_cases(spark, df, cases).collect()}
    assert got == {"1": ("KO", 2, 5), "2": ("KO", 1, 3), "3": ("OK", 0, 0)}


def one_metric(spark, value, dtype="double"):
    return spark.createDataFrame([(value,)], f"m {dtype}")


@pytest.mark.parametrize(
    "src, tgt, scale, rel, result",
    [
        (0.0, 0.0, 6, 0.0, "OK"),
        (0.0, 7.0, 6, 1.0, "KO"),
        (7.0, 0.0, 6, 1.0, "KO"),
        (100.0, 105.0, 6, 0.05, "OK"),
        (1.00, 1.05, 6, 0.05, "OK"),
        (100.0, 95.0, 6, 0.05, "OK"),
        (95.0, 100.0, 6, 0.052631578947, "KO"),
        (-100.0, 100.0, 6, 2.0, "KO"),
        (0.4, 0.1, 6, 0.75, "KO"),
        (0.4, 0.1, 0, 0.0, "OK"),
    ],
)
def test_consistency_rules(spark, src, tgt, scale, rel, result):
    s, t = one_metric(spark, src), one_metric(spark, tgt)
    pair = compare_metrics(s, t, scale).first()
    assert pair.rel_diff == pytest.approx(rel, abs=1e-12)
    verdict = check_consistency(s, t, 0.05, scale).first()
    assert (verdict.result, verdict.n_metrics) == (result, 1)


def test_consistency_null_and_unpaired_metrics_pass(spark):
    verdict = check_consistency(one_metric(spark, None), one_metric(spark, 5.0)).first()
    assert (verdict.result, verdict.n_metrics, verdict.metrics) == ("OK", 0, {})
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "y int")
    assert check_consistency(a, b).first().n_metrics == 0
    empty = spark.createDataFrame([], "m double")
    assert check_consistency(empty, one_metric(spark, 1.0)).first().n_metrics == 0


def test_consistency_pairs_lower_cased_names(spark):
    a = spark.createDataFrame([(10, Decimal("2.50"))], "N_Orders bigint, amount decimal(18,2)")
    b = spark.createDataFrame([(10, "2.5")], "n_orders bigint, AMOUNT string")
    rows = {r.metric: r.rel_diff for r in compare_metrics(a, b).collect()}
    assert rows == {"n_orders": 0.0, "amount": 0.0}


@pytest.mark.parametrize("value, dtype", [(float("nan"), "double"), (float("inf"), "double"), ("abc", "string")])
def test_consistency_bad_values_raise(spark, value, dtype):
    with pytest.raises(Exception):
        check_consistency(one_metric(spark, value, dtype), one_metric(spark, 1.0)).collect()


def test_consistency_two_rows_raise(spark):
    two = spark.createDataFrame([(1.0,), (2.0,)], "m double")
    with pytest.raises(Exception):
        check_consistency(two, one_metric(spark, 1.0)).collect()


def test_thresholds():
    assert effective_threshold() == 0.05
    assert effective_threshold(None) == 0.01
    assert effective_threshold(0) == 0.01
    assert effective_threshold(-0.5) == 0.01
    assert effective_threshold(0.2) == 0.2
