"""Expressions shared by the checks. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verdict values written to the results history.
OK, KO, ERROR = "OK", "KO", "ERROR"

BLANK_PATTERN = r"^\s*$"


def is_blank(c: Column) -> Column:
    """NULL, empty, or only white space (spaces, tabs, line breaks)."""
    return c.isNull() | c.rlike(BLANK_PATTERN)


def text_is_blank(text: str | None) -> bool:
    return text is None or text.strip() == ""


def passes(where: str | None) -> Column:
    """Row filter of a check: a NULL or blank filter keeps every row, and a row
    passes a filter only when the predicate is true (NULL fails)."""
    if text_is_blank(where):
        return F.lit(True)
    return F.coalesce(F.expr(where), F.lit(False))


def key_struct(keys: str) -> Column:
    """The key tuple of a comma-separated list of key expressions.

    The list is parsed by Spark itself, so expressions that contain commas
    (``coalesce(a, 'x'), b``) work; NULL fields compare equal when grouping.
    """
    return F.expr(f"struct({keys})")


def as_timestamp(expr_text: str) -> Column:
    """A date, timestamp or timestamp_ntz expression as a UTC timestamp."""
    return F.expr(expr_text).cast("timestamp")


def sla_floor(as_of: datetime | Column, sla_minutes: int | Column) -> Column:
    """``as_of`` minus ``sla_minutes`` minutes, in microseconds-exact arithmetic."""
    clock = as_of if isinstance(as_of, Column) else F.lit(as_of)
    sla = sla_minutes if isinstance(sla_minutes, Column) else F.lit(sla_minutes)
    return F.timestamp_micros(F.unix_micros(clock) - sla.cast("long") * F.lit(60_000_000))


def freshness_verdict(max_date: Column, floor: Column) -> Column:
    """OK when the newest timestamp is at or after the floor; NULL is KO."""
    return F.when(max_date >= floor, F.lit(OK)).otherwise(F.lit(KO))


def minutes_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in minutes, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(60_000_000.0)


def rel_diff(source: Column, target: Column) -> Column:
    """Relative difference of two numbers, relative to the source.

    0 when both are 0, 1 when exactly one is 0, else |source - target| / |source|,
    rounded to 12 decimals. Subtraction happens in the input type (decimal stays
    exact); the division is done in double.
    """
    return (
        F.when((source == 0) & (target == 0), F.lit(0.0))
        .when((source == 0) | (target == 0), F.lit(1.0))
        .otherwise(F.round(F.abs(source - target).cast("double") / F.abs(source).cast("double"), 12))
    )


def severity(result: Column) -> Column:
    """Order of badness of a verdict: ERROR, then NULL (or unknown), KO, OK."""
    return (
        F.when(result == OK, F.lit(0))
        .when(result == KO, F.lit(1))
        .when(result == ERROR, F.lit(3))
        .otherwise(F.lit(2))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp; jobs run with the session zone set to UTC."""
    return F.to_date(ts)
