"""Lines that repeat across documents stay only in the first document.

Each line becomes a 128-bit hash with its document and position. The hashes are
range-partitioned and sorted by hash, document and position, so one pass over a
partition sees each hash's first document first. A hash that many documents
hold may span several partitions: each partition also reports the first
document of the hashes at its two ends, and these few rows settle whether its
first hash began earlier. The result is a compressed bitmap of the lines to
keep for each document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm import arrays
from vigil.llm.tables import stored

#: Shorter lines always stay.
MIN_CHARS = 10
SPACE = b"\t\n\x0b\x0c\r "
_SORTED = "k1 long, k2 long, doc_id long, line int, edge int"


def _keyed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for first, texts in arrays.chunks(batch.column("text"), 1 << 22):
            digests, owners, lines = [], [], []
            for i in range(len(texts)):
                for line, raw in enumerate(texts.text(i).split(b"\n")):
                    key = raw.strip(SPACE)
                    if len(key) < MIN_CHARS or len(key) < 4 * MIN_CHARS and len(key.decode()) < MIN_CHARS:
                        continue
                    digests.append(hashlib.md5(key.lower(), usedforsecurity=False).digest())
                    owners.append(i)
                    lines.append(line)
            keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(ids[first:][owners] if owners else ids[:0]),
                 pa.array(lines, pa.int32())],
                ["k1", "k2", "doc_id", "line"],
            )


def _later_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From sorted rows, those whose hash an earlier document holds (``edge``
    0). The first document of the partition's first hash is uncertain: its
    lines come with ``edge`` 1. The first document of the partition's last hash
    comes once with ``edge`` 2, for the partitions after it."""
    key = owner = None  # the current hash and the first document that holds it
    opening = True  # whether the partition's first hash is still the current one
    for rows in batches:
        if rows.empty:
            continue
        k1, k2, doc = rows.k1.to_numpy(), rows.k2.to_numpy(), rows.doc_id.to_numpy()
        begins = np.ones(len(rows), bool)
        begins[1:] = (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])
        begins[0] = (k1[0], k2[0]) != key
        at = np.maximum.accumulate(np.where(begins, np.arange(len(rows)), -1))
        first = np.where(at >= 0, doc[at], owner if owner is not None else -1)
        still_open = np.zeros(len(rows), bool)
        if opening:
            later = np.flatnonzero(begins)[1 if key is None else 0 :]
            still_open[: later[0] if len(later) else len(rows)] = True
            opening = not len(later)
        key, owner = (k1[-1], k2[-1]), first[-1]
        copy = doc != first
        out = rows[copy | still_open]
        yield out.assign(edge=np.where(copy, 0, 1)[copy | still_open].astype(np.int32))
    if key is not None:
        yield pd.DataFrame({"k1": [key[0]], "k2": [key[1]], "doc_id": [owner], "line": [-1], "edge": [2]})


def _bitmap(lines: pd.Series) -> bytes:
    mask = np.zeros(int(lines.max()) + 1, bool)
    mask[lines] = True
    return zlib.compress(np.packbits(mask).tobytes(), 1)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, dropped)`` for each document that loses lines: a compressed
    bitmap with a set bit for every line to drop; lines after its end stay.
    ``kept_text`` applies it.

    Lines end at ``\\n``. They count as equal if they agree without the ASCII
    white space around them and with A-Z in lower case. A line that at least
    two documents hold stays in the smallest ``doc_id`` only, there with all
    its repeats. NULL texts have no lines to drop. Rows without an id are left
    alone, and rows that repeat an id count as one document.
    """
    lines = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    lines = lines.mapInArrow(_keyed_lines, "k1 long, k2 long, doc_id long, line int")
    ordered = lines.repartitionByRange("k1", "k2", "doc_id").sortWithinPartitions("k1", "k2", "doc_id", "line")
    found = stored(ordered.mapInPandas(_later_copies, _SORTED), "repeated-lines")
    ends = found.where("edge > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("first"))
    late = found.where("edge = 1").join(ends, ["k1", "k2"]).where("doc_id > first")
    dropped = found.where("edge = 0").select("doc_id", "line").unionByName(late.select("doc_id", "line"))
    bitmap = F.pandas_udf(_bitmap, "binary")
    return dropped.groupBy("doc_id").agg(bitmap("line").alias("dropped"))


def dropped_lines(bitmap: bytes | None) -> np.ndarray:
    """The positions of the lines that a bitmap drops."""
    if bitmap is None:
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)))


def kept_text(text: bytes, bitmap: bytes | None) -> tuple[bytes, int, int]:
    """The text without its dropped lines, the number of lines it had and the
    number dropped."""
    lines, gone = text.split(b"\n"), dropped_lines(bitmap)
    n = len(lines)
    for i in gone[gone < n][::-1].tolist():
        del lines[i]
    return b"\n".join(lines), n, n - len(lines)
