"""Loading and validating definitions, and applying their change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from vigil.operators.definitions import load_definitions, validate_definitions
from vigil.operators.feed import net_changes, quarantine
from vigil.plans.definitions import synced
from vigil.session import utc
from vigil.sources.schemas import CHANGE_SCHEMA, DEFINITION_COLUMNS, DEFINITION_SCHEMA


def definition(**kw):
    base = dict.fromkeys(DEFINITION_COLUMNS)
    base.update(check_id="C", check_name="n", check_type="UNIQUENESS", target_schema="s", target_table="t",
                columns_key="k", schedule="1 HOUR", is_active=True, threshold_diff=0.05)
    base.update(kw)
    return tuple(base[c] for c in DEFINITION_COLUMNS)


def test_defaults_fill_absent_columns_only(spark):
    declared = spark.createDataFrame([("A", None)], "check_id string, threshold_diff double")
    row = load_definitions(declared, utc(2024, 2, 1)).first()
    assert row.threshold_diff is None and row.is_active is True
    assert row.created_at == datetime(2024, 2, 1) and row.schedule is None
    row = load_definitions(declared.drop("threshold_diff"), utc(2024, 2, 1)).first()
    assert row.threshold_diff == 0.05


def test_validation_reasons_in_order(spark):
    rows = [
        definition(check_id="ok"),
        definition(check_id="m1", check_name=None),
        definition(check_id="m2", check_type="CONSISTENCY", target_schema=None, consistency_source_query="q",
                   consistency_target_query="q"),
        definition(check_id="dup"),
        definition(check_id="dup", check_name=None),
        definition(check_id="t1", check_type=" UNIQUENESS "),
        definition(check_id="k1", columns_key=" \t\n"),
        definition(check_id="s1", check_type="FRESHNESS", reference_value=-1),
        definition(check_id="q1", check_type="CONSISTENCY", consistency_source_query="q", consistency_target_query="  "),
        definition(check_id="inactive", is_active=False),
    ]
    got = {(r.check_id, r.check_name): r.reason for r in validate_definitions(spark.createDataFrame(rows, DEFINITION_SCHEMA)).collect()}
    assert got == {
        ("ok", "n"): None,
        ("m1", None): "missing_required",
        ("m2", "n"): None,
        ("dup", "n"): "duplicate_id",
        ("dup", None): "missing_required",
        ("t1", "n"): "unsupported_type",
        ("k1", "n"): "missing_columns_key",
        ("s1", "n"): "missing_sla",
        ("q1", "n"): "missing_query",
        ("inactive", "n"): None,
    }


def change(seq, check_id, action, is_update=False, name="n", at=1):
    d = dict(zip(DEFINITION_COLUMNS, definition(check_id=check_id, check_name=name)))
    return (seq, *[d[c] for c in DEFINITION_COLUMNS], action, is_update, datetime(2024, 1, at))


def test_sync_rules_and_feed_reports(spark):
    defs = spark.createDataFrame([definition(check_id="A"), definition(check_id="A"), definition(check_id="B")], DEFINITION_SCHEMA)
    feed_rows = [
        change(2, "B", "DELETE", True, "old", 2),
        change(2, "B", "INSERT", True, "new", 2),
        change(1, "B", "DELETE", False, "x", 1),
        change(3, "C", "INSERT", False, "c", 3),
        change(3, "C", "INSERT", False, "c", 3),
        change(4, "Z", "DELETE", False, "z", 4),
        change(5, None, "INSERT", False, "null", 5),
        change(6, "A", "UPDATE", False, "bad", 6),
        change(7, "D", "INSERT", True, "half", 7),
    ]
    feed = spark.createDataFrame(feed_rows, CHANGE_SCHEMA)
    current = sorted((r.check_id, r.check_name) for r in synced(defs, feed).collect())
    assert current == [("A", "n"), ("A", "n"), ("B", "new"), ("C", "c"), ("D", "half")]
    shuffled = spark.createDataFrame(list(reversed(feed_rows)), CHANGE_SCHEMA)
    assert sorted((r.check_id, r.check_name) for r in synced(defs, shuffled).collect()) == current
    net = {r.check_id: (r.net_action, r.seq, r.n_commits, r.upserted_name) for r in net_changes(feed).collect()}
    assert net == {"B": ("INSERT", 2, 2, "new"), "C": ("INSERT", 3, 1, "c"), "Z": ("DELETE", 4, 1, None), "D": ("INSERT", 7, 1, "half")}
    reasons = sorted((r.seq, r.reason or "") for r in quarantine(feed).collect())
    assert reasons == [(1, ""), (2, ""), (2, ""), (3, ""), (3, "replay"), (4, ""), (5, "missing_key"), (6, "bad_action"), (7, "broken_update")]


def test_sync_is_idempotent(spark):
    defs = spark.createDataFrame([definition(check_id="A")], DEFINITION_SCHEMA)
    feed = spark.createDataFrame([change(1, "A", "DELETE"), change(2, "B", "INSERT")], CHANGE_SCHEMA)
    once = synced(defs, feed)
    twice = synced(once, feed)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    assert once.select(F.col("check_id")).collect()[0].check_id == "B"


def test_replayed_copies_are_re_expanded_in_chunks(spark, monkeypatch):
    import vigil.operators.feed as feed_ops

    monkeypatch.setattr(feed_ops, "COPY_CHUNK", 2)
    feed = spark.createDataFrame([change(1, "A", "INSERT")] * 5 + [change(2, "B", "INSERT")], CHANGE_SCHEMA)
    reasons = sorted((r.check_id, r.reason or "") for r in quarantine(feed).collect())
    assert reasons == [("A", "")] + [("A", "replay")] * 4 + [("B", "")]
