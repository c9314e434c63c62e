"""Change capture: the hand-made case, the round-trip law and the batch rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigil.operators.changes import apply_changes, table_changes

SCHEMA = "id int, v string"


def order(t):
    return tuple((x is None, str(x)) for x in t)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=order)


def test_hand_made_changes(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, None)], SCHEMA)
    after = spark.createDataFrame([(2, "B"), (3, None), (4, "d"), (5, "e")], SCHEMA)
    got = rows(table_changes(before, after, ["id"]))
    assert got == sorted(
        [
            (1, "a", "DELETE", False),
            (2, "B", "INSERT", True),
            (2, "b", "DELETE", True),
            (4, None, "DELETE", True),
            (4, "d", "INSERT", True),
            (5, "e", "INSERT", False),
        ],
        key=order,
    )
    assert rows(apply_changes(before, table_changes(before, after, ["id"]), ["id"], None)) == rows(after)


def test_apply_rules(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2")], SCHEMA)
    changes = spark.createDataFrame(
        [(1, "x", "DELETE"), (1, "y", "INSERT"), (9, None, "DELETE"), (2, "z", "UPDATE"), (3, "c", "insert")],
        "id int, v string, action string",
    )
    got = rows(apply_changes(current, changes, ["id"], None))
    # INSERT beats DELETE of the same key; unknown actions and unknown deletes do nothing;
    # untouched keys keep all their rows.
    assert got == [(1, "y"), (2, "b"), (2, "b2")]
    assert rows(apply_changes(current, changes.where("false"), ["id"], None)) == rows(current)


def test_highest_sequence_wins_whatever_the_order(spark):
    current = spark.createDataFrame([(1, "a")], SCHEMA)
    changes = [(1, "new", "INSERT", 5), (1, "old", "DELETE", 3), (1, "gone", "DELETE", 7), (2, "p", "INSERT", 1)]
    schema = "id int, v string, action string, seq bigint"
    for order in (changes, list(reversed(changes))):
        got = rows(apply_changes(current, spark.createDataFrame(order, schema), ["id"]))
        assert got == [(2, "p")]


snapshots = st.dictionaries(st.integers(0, 30), st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(before=snapshots, after=snapshots)
def test_round_trip_law_and_idempotence(spark, before, after):
    b = spark.createDataFrame(sorted(before.items()), SCHEMA)
    a = spark.createDataFrame(sorted(after.items()), SCHEMA)
    changes = table_changes(b, a, ["id"])
    once = apply_changes(b, changes, ["id"], None)
    assert rows(once) == rows(a)
    assert rows(apply_changes(once, changes, ["id"], None)) == rows(a)
    unchanged = {k for k in before.keys() & after.keys() if before[k] == after[k]}
    assert not unchanged & {r.id for r in changes.collect()}
