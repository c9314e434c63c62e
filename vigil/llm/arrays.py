"""Texts of an Arrow column as numpy arrays: words, shingles and their hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A word's hash is a polynomial over its bytes modulo 2**64, which one pass over
the column's buffer yields for all its words at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, so that the arrays stay in the CPU's cache.
CHUNK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> _U(33))
    x *= _U(0xFF51AFD7ED558CCD)
    x ^= x >> _U(33)
    x *= _U(0xC4CEB9FE1A85EC53)
    x ^= x >> _U(33)
    return x


def seeds(n: int, stream: int) -> np.ndarray:
    """``n`` fixed odd multipliers; another ``stream`` gives others."""
    return mix(np.arange(1, n + 1, dtype=_U) + _U(stream << 32)) | _U(1)


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: White space and ASCII punctuation.
IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _codes(breaks: np.ndarray) -> np.ndarray:
    codes = seeds(256, 1)[LOWER]
    codes[breaks] = 0
    return codes


_CODES = {False: _codes(IS_SPACE), True: _codes(IS_BREAK)}


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES)
            tables = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(size, base, _U)
                steps[0] = 1
                tables.append(np.multiply.accumulate(steps))
            self.up, self.down = tables
        return self.up, self.down


POWERS = Powers()


@dataclass
class Texts:
    """Consecutive texts: their UTF-8 bytes and the ``n + 1`` bounds between them."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of a string or binary column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if column.type in (pa.binary(), pa.large_binary()) else pa.large_string()
    column = column.cast(kind).fill_null(pa.scalar("", kind))
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """The column's texts in runs of about ``size`` bytes, each with the
    position of its first text. A longer text is a run of its own."""
    texts = texts_of(column)
    first, n = 0, len(texts)
    while first < n:
        last = int(np.searchsorted(texts.bounds, texts.bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        lo, hi = texts.bounds[first], texts.bounds[last]
        yield first, Texts(texts.data[lo:hi], texts.bounds[first : last + 1] - lo)
        first = last


@dataclass
class Words:
    """Hashes of the words of all texts; those of text ``i`` lie between
    ``bounds[i]`` and ``bounds[i + 1]``. ``starts`` are their first bytes."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray


def words(texts: Texts, punctuation_breaks: bool = False) -> Words:
    """The words of all texts. With ``punctuation_breaks``, ASCII punctuation
    separates words as white space does."""
    data, n = texts.data, len(texts.data)
    if not n:
        return Words(np.zeros(0, _U), np.zeros(len(texts.bounds), np.int64), np.zeros(0, np.int64))
    space = (IS_BREAK if punctuation_breaks else IS_SPACE)[data]
    first = ~space
    first[1:] &= space[:-1]
    begins = texts.bounds[:-1]
    begins = begins[begins < n]
    first[begins] = ~space[begins]
    starts = np.flatnonzero(first)
    up, down = POWERS.upto(n)
    if len(starts):
        values = _CODES[punctuation_breaks][data]
        values *= up[:n]
        hashes = mix(np.add.reduceat(values, starts) * down[starts])
    else:
        hashes = np.zeros(0, _U)
    return Words(hashes, np.searchsorted(starts, texts.bounds), starts)


def grams(hashes: np.ndarray, *steps: int, stream: int) -> np.ndarray:
    """One hash for the words at ``i`` and at ``i + step`` for each step, for
    every ``i`` that has them all. Callers drop those that cross texts."""
    n = max(0, len(hashes) - max(steps, default=0))
    factor = seeds(len(steps) + 1, stream)
    out = hashes[:n] * factor[0]
    for f, step in zip(factor[1:], steps):
        out += hashes[step : step + n] * f
    return mix(out)


def shingle_sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words.
    A shorter text has its whole word sequence as the only run; a text
    without words has none."""
    factor, runs = seeds(size, 2), grams(found.hashes, *range(1, size), stream=2)
    for lo, hi in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if hi - lo >= size:
            yield np.unique(runs[lo : hi - size + 1])
        elif hi > lo:
            whole = (found.hashes[lo:hi] * factor[: hi - lo]).sum(dtype=_U) + _U(hi - lo)
            yield mix(np.array([whole], _U))
        else:
            yield runs[:0]


class HashIndex:
    """Row numbers by 64-bit hash (not 0), in an open-addressing table that
    grows with what it holds."""

    def __init__(self) -> None:
        self.n = 0
        self._empty(1 << 12)

    def _empty(self, slots: int) -> None:
        self.keys, self.rows, self.mask = np.zeros(slots, _U), np.zeros(slots, np.int32), slots - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, or -1."""
        slot = (hashes & _U(self.mask)).astype(np.int64)
        rows, there = self.rows.take(slot), self.keys.take(slot)
        other = there != hashes
        rows[other] = -1
        left = np.flatnonzero(other & (there != 0))  # most are at their first slot, or nowhere
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.mask
            there = self.keys[slot]
            hit = there == hashes[left]
            rows[left[hit]] = self.rows[slot[hit]]
            on = ~hit & (there != 0)
            left, slot = left[on], slot[on]
        return rows

    def add(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        """Add distinct hashes that the table does not hold."""
        self.n += len(hashes)
        if 2 * self.n > len(self.keys):
            held = self.keys != 0
            hashes, rows = np.append(self.keys[held], hashes), np.append(self.rows[held], rows)
            self._empty(1 << (2 * self.n).bit_length())
        slot = (hashes & _U(self.mask)).astype(np.int64)
        while len(hashes):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[free]  # of several for one slot, one wins
            won = free & (self.keys[slot] == hashes)
            self.rows[slot[won]] = rows[won]
            hashes, rows, slot = hashes[~won], rows[~won], (slot[~won] + 1) & self.mask
