"""Vector columns as numpy matrices, and sums over all tasks.

Between steps, vectors of whole numbers are stored as little-endian 64-bit
integers in a binary column, which a task reads as one matrix without copying
each entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are kept within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def whole_numbers(table: DataFrame, column: str, key: str, scale: int, size: int) -> DataFrame:
    """``(key, vector)``: each entry ``x`` as the whole number ``floor(scale *
    x)``, kept within ``LARGEST``. Vectors that are NULL, hold a NULL, NaN or
    infinite entry, or are longer than ``size`` have no row; zeros fill up
    shorter ones."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            lengths = lists.value_lengths().fill_null(size + 1).to_numpy()
            entries = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
            counted = np.where(lists.is_valid().to_numpy(zero_copy_only=False), lengths, 0)
            owners = np.repeat(np.arange(len(lengths)), counted)
            good = lengths <= size
            good[owners[~np.isfinite(entries)]] = False
            row = np.cumsum(good) - 1
            mine = good[owners]
            place = np.arange(len(entries)) - np.repeat(np.cumsum(counted) - counted, counted)
            matrix = np.zeros((np.count_nonzero(good), size), "<i8")
            matrix[row[owners[mine]], place[mine]] = np.clip(np.floor(entries[mine] * scale), -LARGEST, LARGEST)
            bounds = np.arange(len(matrix) + 1, dtype=np.int64) * 8 * size
            packed = pa.Array.from_buffers(pa.large_binary(), len(matrix), [None, pa.py_buffer(bounds), pa.py_buffer(matrix)])
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), packed.cast(pa.binary())], [key, "vector"])

    kind = table.schema[key].dataType.simpleString()
    return table.select(key, column).mapInArrow(convert, f"{key} {kind}, vector binary")


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The rows of a stored vector column."""
    column = column.cast(pa.large_binary())
    _, bounds, data = column.buffers()
    if not len(column) or not size:
        return np.zeros((len(column), size), np.int64)
    first = np.frombuffer(bounds, np.int64)[column.offset]
    return np.frombuffer(data, "<i8", len(column) * size, first).reshape(-1, size)


def sum_over_tasks(
    vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], exact: bool = False
) -> np.ndarray:
    """``part`` of every batch of rows, added up over all of them. ``part``
    returns arrays of one length, and only their sum reaches the driver. With
    ``exact`` they hold integers, and the sum is an array of Python integers."""
    kind, number = (pa.int64(), "long") if exact else (pa.float64(), "double")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column(0), size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total, kind)], ["at", "value"])

    parts = vectors.select("vector").mapInArrow(add, f"at int, value {number}")
    value = F.col("value").cast("decimal(38,0)") if exact else F.col("value")
    rows = sorted(parts.groupBy("at").agg(F.sum(value).alias("value")).collect())
    return np.array([int(r.value) if exact else r.value for r in rows], object if exact else float)
