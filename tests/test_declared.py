"""Jobs on all declared checks of landed_orders, compared with one query for
each check."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pytest
from vigil.operators.keys import KeyCase, profile_columns, repeated_key_rows
from vigil.plans.declared import MIDNIGHTS, backfilled_history, violating_rows
from vigil.plans.oracles import oracle_queries

TABLES = ["sf0.001", "odd"]


def checks(con, check_type: str) -> list[tuple]:
    """Valid, active checks of landed_orders: id, keys, filter and SLA."""
    return con.execute(
        f"""SELECT check_id, columns_key, coalesce(nullif(trim(where_clause), ''), 'true'), reference_value
        FROM ({oracle_queries()['register_definitions']}) WHERE reason IS NULL AND is_active IS DISTINCT FROM false
        AND check_type = '{check_type}' AND target_schema = 'landing' AND target_table = 'landed_orders'"""
    ).fetchall()


def test_keys_with_nulls_and_odd_numbers(spark):
    rows = [
        (1, None, "a", 0.0), (2, "a", None, -0.0), (3, None, "a", float("nan")), (4, "a", None, float("nan")),
        (5, "A", "a", 1.0), (6, "a ", None, 2.0), (6, "a ", None, 2.0),
    ]
    df = spark.createDataFrame(rows, "id long, x string, y string, z double")
    cases = [KeyCase("x, y"), KeyCase("z"), KeyCase("y, y"), KeyCase("id", "id < 6"), KeyCase("upper(x)", "  ")]
    found = sorted((r.case, r.id, r.n) for r in repeated_key_rows(df, cases, "id").collect())
    assert found == [
        (0, 1, 2), (0, 2, 2), (0, 3, 2), (0, 4, 2), (0, 6, 2),
        (1, 1, 2), (1, 2, 2), (1, 3, 2), (1, 4, 2), (1, 6, 2),
        *[(2, i, 3 if i in (1, 3, 5) else 4) for i in range(1, 7)],
        (4, 1, 2), (4, 2, 3), (4, 3, 2), (4, 4, 3), (4, 5, 3), (4, 6, 2),
    ]


def test_profile_of_odd_values_and_of_an_empty_table(spark):
    rows = [(0.0, "", [1]), (-0.0, "a", [1]), (float("nan"), "A", None), (float("nan"), "a ", [None]), (None, "a", [])]
    df = spark.createDataFrame(rows, "x double, `t.y` string, z array<int>")
    found = {r.column_name: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert found == {"x": (5, 1, 2, 2), "t.y": (5, 0, 4, 1), "z": (5, 1, 3, 1)}
    empty = [tuple(r) for r in profile_columns(df.limit(0)).collect()]
    assert sorted(empty) == [("t.y", 0, 0, 0, 0), ("x", 0, 0, 0, 0), ("z", 0, 0, 0, 0)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_profile_holds_one_column_at_a_time(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a")], "x long, y string")
    assert "Generate" not in plan_of(profile_columns(df))


def test_checks_with_the_same_keys_share_their_counts(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, x string")
    found = repeated_key_rows(df, [KeyCase("x"), KeyCase("x", "id > 1"), KeyCase("x", "id < 3")], "id")
    # Rows move to be counted, to meet the counts, and to be listed once.
    assert plan_of(found).count("Exchange hashpartitioning") <= 3
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 2), (0, 2, 2), (2, 1, 2), (2, 2, 2)]


def test_instants_are_the_midnights_of_january():
    assert (MIDNIGHTS[0].replace(tzinfo=None), MIDNIGHTS[-1].replace(tzinfo=None)) == (datetime(2024, 1, 2), datetime(2024, 2, 1))
