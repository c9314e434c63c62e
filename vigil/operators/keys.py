"""Many key lists of one table at once.

Declared checks name dozens of key lists and filters over the same table.
:func:`keyed_rows` reads the table once and gives a narrow row for each case that
a table row takes part in, with a digest in place of the key's values. Keys of
all types and widths then share one grouping, whatever the number of cases.

A digest has 128 bits from two hashes with different seeds, so no two keys of a
table are taken for one another. NULL equals NULL, NaN equals NaN and -0.0
equals 0.0, as in Spark's own grouping; text compares exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import key_struct, passes

CASE, KEY = "case", "key"


@dataclass(frozen=True)
class KeyCase:
    """A key list with its filter."""

    keys: str
    where: str | None = None


def digest(*fields: tuple[Column, T.DataType]) -> Column:
    """A digest of typed values."""
    parts = []
    for value, kind in fields:
        if isinstance(kind, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0.0)  # -0.0 becomes 0.0
        elif isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
            value = F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"})
        # Hashes pass over NULL, so its place has to be marked.
        parts += [value, value.isNull()]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def columns_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """A digest of some columns of ``df``."""
    return digest(*[(F.col(f"`{c}`"), df.schema[c].dataType) for c in columns])


def key_digest(df: DataFrame, keys: str) -> Column:
    """A digest of a comma-separated list of key expressions over ``df``. Raises
    an AnalysisException if Spark can't resolve them."""
    key = key_struct(keys)
    kinds = [field.dataType for field in df.select(key.alias("k")).schema["k"].dataType.fields]
    numbered = key.cast(T.StructType([T.StructField(f"f{i}", kind) for i, kind in enumerate(kinds)]))
    return digest(*[(numbered[f"f{i}"], kind) for i, kind in enumerate(kinds)])


def keyed_rows(df: DataFrame, cases: Sequence[KeyCase], *columns: Column) -> DataFrame:
    """``(case, key, *columns)``: one row for each row of ``df`` and each case
    whose filter it passes; ``case`` is the position in ``cases``."""
    taking_part = [
        F.when(passes(case.where), F.struct(F.lit(i).alias(CASE), key_digest(df, case.keys).alias(KEY)))
        for i, case in enumerate(cases)
    ]
    found = F.filter(F.array(*taking_part), lambda entry: entry.isNotNull())
    return df.select(F.inline(found), *columns)


def repeated_key_rows(df: DataFrame, cases: Sequence[KeyCase], row_id: str) -> DataFrame:
    """``(case, row_id, n)``: the rows whose key is on ``n`` > 1 rows of its case.

    Rows that share a ``row_id`` count each, and are listed once. Cases with the
    same key list share its counts, and only the repeated keys meet the rows again.
    """
    filters: dict[str, dict[int, str | None]] = {}
    for i, case in enumerate(cases):
        filters.setdefault(case.keys, {})[i] = case.where
    return reduce(DataFrame.unionByName, (_repeated(df, keys, of_key, row_id) for keys, of_key in filters.items()))


def _repeated(df: DataFrame, keys: str, filters: dict[int, str | None], row_id: str) -> DataFrame:
    """:func:`repeated_key_rows` of the cases that have this key list."""
    taking_part = [passes(where).alias(f"in_{i}") for i, where in filters.items()]
    rows = df.select(key_digest(df, keys).alias(KEY), F.col(row_id), *taking_part)
    rows = rows.where(reduce(or_, (F.col(f"in_{i}") for i in filters)))
    counts = rows.groupBy(KEY).agg(*[F.count_if(F.col(f"in_{i}")).alias(f"n_{i}") for i in filters])
    counts = counts.where(reduce(or_, (F.col(f"n_{i}") > 1 for i in filters)))
    entries = [
        F.when(F.col(f"in_{i}") & (F.col(f"n_{i}") > 1), F.struct(F.lit(i).alias(CASE), F.col(f"n_{i}").alias("n"))) for i in filters
    ]
    found = F.filter(F.array(*entries), lambda entry: entry.isNotNull())
    # Half of the digest tells the keys of a row_id apart, and lets the rows of a
    # very frequent key go to many tasks.
    listed = rows.join(counts, KEY).select(F.inline(found), row_id, F.col(KEY)["a"].alias("part"))
    return listed.distinct().select(CASE, row_id, "n")


#: Types whose values are no longer than a digest.
_SHORT = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def profile_columns(df: DataFrame) -> DataFrame:
    """``(column_name, total_rows, null_rows, distinct_values, repeated_values)``
    for every column of ``df``, all counts exact.

    Each column is read and counted on its own, so a task holds the values of one
    column at a time, long ones as digests. Very frequent values are summed up
    before they move. ``repeated_values`` counts the values on more than one row.
    """
    return reduce(DataFrame.unionByName, (_profile(df, name) for name in df.columns))


def _profile(df: DataFrame, name: str) -> DataFrame:
    value = F.col(f"`{name}`")
    if not isinstance(df.schema[name].dataType, _SHORT):
        value = F.when(value.isNotNull(), columns_digest(df, [name]))
    counts = df.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count_if(known).alias("distinct_values"),
        F.count_if(known & (F.col("n") > 1)).alias("repeated_values"),
    ).select(F.lit(name).alias("column_name"), "*")
