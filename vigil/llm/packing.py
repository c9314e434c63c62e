"""Packing documents into training sequences of a fixed number of tokens.

Best-fit decreasing: the longest piece comes first, and each goes to the open
sequence with the least room that is still enough. Only lengths matter for the
choice, and there are no more of them than a sequence has tokens. So Spark counts
the pieces of each length, the driver packs these counts, and every task looks
up the places of its own pieces. The plan's size depends on the length of a
sequence and not on the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.byte_tokens import byte_tokens
from vigil.llm.tables import stored


class Alike(NamedTuple):
    """``n`` sequences with consecutive numbers and equal room."""

    first: int
    n: int
    room: int


class OpenSequences:
    """Sequences with room left. A segment tree over the room counts those below
    each node and finds the least sufficient room in logarithmic time."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.below = [0] * (2 * self.leaves)
        self.alike: list[list[Alike]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.below[node] += change
            node //= 2

    def put(self, sequences: Alike) -> None:
        if sequences.n and sequences.room:
            self.alike[sequences.room].append(sequences)
            self._count(sequences.room, 1)

    def take_tightest(self, length: int) -> Alike | None:
        """Remove and return sequences with the least room for ``length``."""
        node = self.leaves + length
        while not self.below[node]:
            while node % 2:  # a right child: all rooms to its right lie higher up
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.below[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.alike[room].pop()


class Move(NamedTuple):
    """Pieces of one length, numbered from ``first`` on, go to the sequences from
    ``sequence`` on, ``each`` to one, behind the ``offset`` tokens there."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def best_fit_decreasing(counts: Mapping[int, int], size: int) -> list[Move]:
    """Where the pieces go, for the number of pieces of each length. Pieces of
    equal length are placed together; the result is that of one at a time."""
    found, moves, used = OpenSequences(size), [], 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            tightest = found.take_tightest(length)
            if tightest is None:
                tightest = Alike(used, -(-left // (size // length)), size)
                used += tightest.n
            each = tightest.room // length
            moves.append(Move(length, first, each, tightest.first, size - tightest.room))
            placed = min(left, tightest.n * each)
            full, rest = divmod(placed, each)
            found.put(Alike(tightest.first, full, tightest.room - each * length))
            if rest:
                found.put(Alike(tightest.first + full, 1, tightest.room - rest * length))
            touched = full + bool(rest)
            found.put(Alike(tightest.first + touched, tightest.n - touched, tightest.room))
            first, left = first + placed, left - placed
    return moves


def _ranks(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How often each value came before, counting those already ``seen``."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered) + seen[ordered]
    np.add.at(seen, values, 1)
    return ranks


def token_pieces(documents: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """The pieces of every document (``doc_id``, ``text``), with the task that
    made each (``part``) and its ``rank`` among the task's pieces of its length."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = byte_tokens(tokenizer_file), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            owners, rows = [], []
            for owner, text in enumerate(batch.column("text")):
                ids = np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owners.append(owner)
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b])))
            if rows:
                piece, start, length, crc = np.array(rows, np.int64).T
                columns = [
                    batch.column("doc_id").take(pa.array(owners)), pa.array(piece, pa.int32()), pa.array(start),
                    pa.array(length, pa.int32()), pa.array(crc), pa.array(np.full(len(rows), part, np.int32)),
                    pa.array(_ranks(length, seen)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(pieces, f"doc_id {key}, piece int, start long, length int, ids_crc32 long, part int, rank long")


def pack(documents: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document (``doc_id``, ``text``) in sequences of at most
    ``size`` tokens: ``(doc_id, piece, start, length, ids_crc32, sequence_id,
    offset)``, one row per piece.

    A document is its token ids and ``end_id``. One that is longer than a
    sequence is cut into pieces of ``size`` tokens, of which only the first may
    be shorter. NULL and empty texts have the end id alone. Rows that repeat an
    id, or have none, are packed like any other.
    """
    spark = documents.sparkSession
    pieces = stored(token_pieces(documents, tokenizer_file, size, end_id), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    moves = best_fit_decreasing(totals, size)
    plan = spark.sparkContext.broadcast(np.array(moves, np.int64).reshape(-1, len(Move._fields)))

    # Pieces of a length are numbered through, task by task.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(firsts, ["length", "part"]).withColumn("number", F.col("rank") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length = plan.value[np.lexsort((plan.value[:, 1], plan.value[:, 0]))]
        lengths, firsts, each, sequence, offset = by_length.T
        starts = {n: int(i) for n, i in zip(*np.unique(lengths, return_index=True))}
        for batch in batches:
            length, number = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "number"))
            move = np.empty(len(length), np.int64)
            for n in np.unique(length):
                mine, start = length == n, starts[n]
                end = start + np.count_nonzero(lengths == n)
                move[mine] = start + np.searchsorted(firsts[start:end], number[mine], "right") - 1
            whole, rest = np.divmod(number - firsts[move], each[move])
            placed = [pa.array(sequence[move] + whole), pa.array(offset[move] + rest * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], [*batch.schema.names[:-1], "sequence_id", "offset"])

    key = documents.schema["doc_id"].dataType.simpleString()
    kept = numbered.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "number")
    return kept.mapInArrow(
        place, f"doc_id {key}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
