"""Passages of benchmark items in documents, found despite small edits.

An item may differ from its copy in a document by a budget of character edits,
a fixed share of its length. Cut into one piece more than the budget, at least
one piece is unchanged in any such copy (pigeonhole). Documents are searched
for the pieces with a rolling hash, and around each hit the smallest edit
distance is computed with Myers' bit-parallel algorithm.

Texts are compared by their letters, digits and other non-ASCII characters
only: A-Z in lower case, and every run of other characters as one space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm import arrays

#: Edits allowed, as a share of an item's length.
EDIT_SHARE = 0.05
#: Items are sent to the tasks in blocks of about this many at most.
ITEMS_PER_BLOCK = 20_000
#: Bytes that are hashed at the start of each piece, by the piece's length.
WINDOWS = (12, 4, 1)

_U = np.uint64


def plain(data: np.ndarray) -> np.ndarray:
    """The bytes of a text without what comparison ignores."""
    out = arrays.LOWER[data]
    gap = arrays.IS_BREAK[out]
    out[gap] = 32
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    return out[keep]


def edits(item: bytes, text: bytes) -> int:
    """The smallest number of edits between ``item`` and any part of ``text``
    (Myers 1999: one bit per position of the item)."""
    size = len(item)
    masks: dict[int, int] = defaultdict(int)
    for i, byte in enumerate(item):
        masks[byte] |= 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best = size
    for byte in text:
        match = masks.get(byte, 0)
        vertical = match | down
        match = (((match & up) + up) ^ up) | match
        plus = down | ~(match | up) & full
        minus = up & match
        distance += bool(plus & top) - bool(minus & top)
        best = min(best, distance)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(vertical | plus) & full, plus & vertical
    return best


class Pieces:
    """The pieces of a block of items, by the hash of their first bytes."""

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float) -> None:
        self.items = items
        self.budgets = [int(len(text) * edit_share) for _, text in items]
        self.tables: dict[int, dict[int, list[tuple[int, int]]]] = {w: defaultdict(list) for w in WINDOWS}
        for at, (_, text) in enumerate(items):
            cuts = np.linspace(0, len(text), self.budgets[at] + 2).astype(int).tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                window = next(w for w in WINDOWS if b - a >= w)
                piece = np.frombuffer(text[a : a + window], np.uint8)
                self.tables[window][int(_windows(piece, window)[0])].append((at, a))
        self.tables = {w: table for w, table in self.tables.items() if table}
        # One bit for each value of a hash's last 22 bits: a first, cheap test.
        self.filters = {}
        for window, table in self.tables.items():
            self.filters[window] = np.zeros(1 << 22, bool)
            self.filters[window][np.array([*table], _U) & _U((1 << 22) - 1)] = True

    def find(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items that the text holds, with the number of edits."""
        raw = text.tobytes()
        best: dict[int, int] = {}
        done: set[tuple[int, int]] = set()
        for window, table in self.tables.items():
            hashes = _windows(text, window)
            maybe = np.flatnonzero(self.filters[window][hashes & _U((1 << 22) - 1)])
            for at, value in zip(maybe.tolist(), hashes[maybe].tolist()):
                for item, offset in table.get(value, ()):
                    _, wanted = self.items[item]
                    budget, start = self.budgets[item], at - offset
                    if (item, start) in done:
                        continue
                    done.add((item, start))
                    part = raw[max(0, start - budget) : start + len(wanted) + budget]
                    if best.get(item, budget + 1) > 0 and (n := edits(wanted, part)) <= budget:
                        best[item] = min(n, best.get(item, n))
        yield from best.items()


def _windows(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes."""
    n = len(data) - size + 1
    if n < 1:
        return np.zeros(0, _U)
    up, down = arrays.POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return arrays.mix((sums[size:] - sums[:-size]) * down[:n])


_BYTES = arrays.seeds(256, 4)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """``(doc_id, item_id, n_edits)`` for every document of ``documents``
    (``doc_id``, ``text``) and item of ``benchmark`` (``item_id``, ``text``)
    that it holds within the item's edit budget.

    Items without letters or digits match nothing; NULL and empty texts hold
    nothing. Rows without a ``doc_id`` or ``item_id`` are searched as others.
    Items with equal text and id count once.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        texts = [(r.item_id, plain(np.frombuffer(r.text.encode(), np.uint8)).tobytes().strip()) for r in rows]
        pieces = spark.sparkContext.broadcast([(i, text) for i, text in texts if text])
        part = documents.select("doc_id", "text").mapInArrow(
            _searched(pieces, edit_share), "doc_id long, item_id long, n_edits int"
        )
        found = part if found is None else found.unionByName(part)
    return found


def _searched(items, edit_share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(items.value, edit_share)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), arrays.texts_of(batch.column("text"))
            rows = [
                (ids[i], pieces.items[item][0], n)
                for i in range(len(texts))
                for item, n in pieces.find(plain(texts.data[texts.bounds[i] : texts.bounds[i + 1]]))
            ]
            doc, item, n = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(item, pa.int64()), pa.array(n, pa.int32())],
                ["doc_id", "item_id", "n_edits"],
            )

    return search
