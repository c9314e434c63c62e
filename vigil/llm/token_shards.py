"""Token ids of a corpus in wavelet matrices, one per shard.

A shard holds the ids of consecutive documents. Its wavelet matrix stores one
bit-plane per bit of an id, highest first; each plane lists the ids in the
order that the planes above have left, zeros before ones. Counts of ones per
block (the rank directory) make it possible to read single ids, to count an id
in a range and to find its n-th occurrence without decoding the rest. Planes
are compressed in blocks, so a reader unpacks only the blocks that it touches.

A shard is a self-contained byte string: ``MAGIC``, the length of a JSON
header, the header and the compressed blocks. ``write_shards`` stores shards as
rows of a Parquet table, so that Spark commits whole files only and any store
that Spark reaches will do; ``to_file`` and ``from_file`` use plain files.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm import arrays
from vigil.llm.tables import shared_folder
from vigil.llm.word_tokens import word_tokens
from vigil.session import work_dir

MAGIC = b"WVMX0001"
#: Bits per compressed block and per entry of the rank directory.
BLOCK_BITS = 1 << 15
#: Ids per shard at most, unless a single document has more.
SHARD_IDS = 1 << 21
END_OF_TEXT = 2


def pack(ids: np.ndarray) -> bytes:
    """The wavelet matrix of unsigned ids as a byte string."""
    ids = np.ascontiguousarray(ids, np.uint32)
    bits = max(1, int(ids.max(initial=0)).bit_length())
    if bits <= 16:
        ids = ids.astype(np.uint16)
    blocks, ranks, sizes = [], [], []
    for bit in range(bits - 1, -1, -1):
        ones = (ids >> bit & 1).astype(bool)
        packed = np.packbits(ones)
        step = BLOCK_BITS // 8
        parts = [packed[i : i + step].tobytes() for i in range(0, len(packed), step)]
        squeezed = [pa.compress(part, codec="zstd", asbytes=True) for part in parts]
        # A block that does not shrink stays as it is.
        kept = [min(part, small, key=len) for part, small in zip(parts, squeezed)]
        blocks += kept
        sizes.append([len(part) for part in kept])
        counts = np.add.reduceat(ones, np.arange(0, len(ones), BLOCK_BITS), dtype=np.int64) if len(ones) else []
        ranks.append(np.append(0, np.cumsum(counts)).astype(int).tolist())
        ids = np.concatenate([ids[~ones], ids[ones]])
    header = json.dumps({"n": len(ids), "bits": bits, "sizes": sizes, "ranks": ranks}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *blocks])


@dataclass
class WaveletMatrix:
    """Reads a packed shard. Positions and occurrence numbers count from 0."""

    data: bytes

    def __post_init__(self) -> None:
        if self.data[:8] != MAGIC:
            raise ValueError("not a token shard")
        (size,) = struct.unpack_from("<I", self.data, 8)
        header = json.loads(self.data[12 : 12 + size])
        self.n, self.bits, self.ranks = header["n"], header["bits"], header["ranks"]
        flat = np.cumsum([12 + size, *(s for plane in header["sizes"] for s in plane)])
        self.at, first = [], 0
        for plane in header["sizes"]:
            self.at.append(flat[first : first + len(plane) + 1])
            first += len(plane)
        self._blocks: dict[tuple[int, int], np.ndarray] = {}

    def __len__(self) -> int:
        return self.n

    @classmethod
    def from_file(cls, path: str) -> WaveletMatrix:
        with open(path, "rb") as file:
            return cls(file.read())

    def to_file(self, path: str) -> None:
        with open(path, "xb") as file:
            file.write(self.data)

    def _bits_of(self, plane: int, block: int) -> np.ndarray:
        if (plane, block) not in self._blocks:
            raw = self.data[self.at[plane][block] : self.at[plane][block + 1]]
            n = min(BLOCK_BITS, self.n - block * BLOCK_BITS)
            if len(raw) != (n + 7) // 8:
                raw = pa.decompress(raw, (n + 7) // 8, codec="zstd", asbytes=True)
            self._blocks[plane, block] = np.unpackbits(np.frombuffer(raw, np.uint8), count=n)
        return self._blocks[plane, block]

    def _ones(self, plane: int, i: int) -> int:
        """Ones before position ``i`` of a plane."""
        block, rest = divmod(i, BLOCK_BITS)
        return self.ranks[plane][block] + (int(self._bits_of(plane, block)[:rest].sum()) if rest else 0)

    @cached_property
    def _zeros(self) -> list[int]:
        return [self.n - ranks[-1] for ranks in self.ranks]

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for plane in range(self.bits):
            bit = int(self._bits_of(plane, i // BLOCK_BITS)[i % BLOCK_BITS])
            ones = self._ones(plane, i)
            i = self._zeros[plane] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands between two positions."""
        lo, hi = self._range(token, start, self.n if end is None else end)
        return hi - lo

    def _range(self, token: int, lo: int, hi: int) -> tuple[int, int]:
        if token >> self.bits:
            return 0, 0
        for plane in range(self.bits):
            a, b = self._ones(plane, lo), self._ones(plane, hi)
            if token >> (self.bits - 1 - plane) & 1:
                lo, hi = self._zeros[plane] + a, self._zeros[plane] + b
            else:
                lo, hi = lo - a, hi - b
        return lo, hi

    def find(self, token: int, nth: int = 0) -> int:
        """The position of the ``nth`` occurrence of ``token``, or -1."""
        lo, hi = self._range(token, 0, self.n)
        if not 0 <= nth < hi - lo:
            return -1
        i = lo + nth
        for plane in range(self.bits - 1, -1, -1):
            bit = token >> (self.bits - 1 - plane) & 1
            i = self._select(plane, bit, i - self._zeros[plane] if bit else i)
        return i

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """The position of the ``nth`` one or zero of a plane."""
        before = np.array(self.ranks[plane])
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK_BITS, self.n) - before
        block = int(np.searchsorted(before, nth, "right")) - 1
        hits = np.flatnonzero(self._bits_of(plane, block) == bit)
        return block * BLOCK_BITS + int(hits[nth - before[block]])

    def ids(self) -> np.ndarray:
        """All ids, by undoing the planes from the lowest up."""
        out = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for plane in range(self.bits - 1, -1, -1):
            blocks = range(len(self.at[plane]) - 1)
            ones = np.concatenate([self._bits_of(plane, b) for b in blocks] or [np.zeros(0, np.uint8)]).astype(bool)
            for b in blocks:
                del self._blocks[plane, b]
            lower, zeros = out, self._zeros[plane]
            out = np.empty_like(lower)
            out[~ones] = lower[:zeros]
            out[ones] = lower[zeros:] | out.dtype.type(1 << (self.bits - 1 - plane))
        return out


_SHARDS = "part int, start long, n_ids long, doc_ids array<long>, sizes array<long>, ids binary"


def _packed(tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_tokens(tokenizer_file), TaskContext.get().partitionId(), 0
        ids, docs, sizes = [], [], []

        def shard() -> pa.RecordBatch:
            columns = [[part], [start], [sum(sizes)], [docs], [sizes], [pack(np.concatenate(ids))]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["part", "start", "n_ids", "doc_ids", "sizes", "ids"]
            )

        for batch in batches:
            for first, texts in arrays.chunks(batch.column("text")):
                flat, bounds = encoder.encode(texts)
                if docs and sum(sizes) + len(flat) > SHARD_IDS:
                    yield shard()
                    start += sum(sizes)
                    ids, docs, sizes = [], [], []
                ids.append(np.insert(flat, bounds[1:], end_id))
                docs += batch.column("doc_id").slice(first, len(texts)).to_pylist()
                sizes += (np.diff(bounds) + 1).tolist()
        if docs:
            yield shard()

    return write


def write_shards(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = END_OF_TEXT) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) in ascending ``doc_id``
    order into shards under ``path``, a new folder. ``end_id`` closes each
    document; a NULL or empty text is that id alone. Rows without an id come
    first, and rows that repeat an id follow each other.

    Each shard is a row: the write partition it belongs to (``part``; parts
    follow the order of ids), its ``start`` within that part, the documents'
    ids and sizes, and the packed token ids, which must fit 16 bits.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(_packed(tokenizer_file, end_id), _SHARDS)
    shards.write.option("compression", "none").parquet(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            start, docs, sizes, packed = (batch.column(c)[row] for c in ("start", "doc_ids", "sizes", "ids"))
            ids = WaveletMatrix(packed.as_py()).ids().astype("<u4")
            sizes = sizes.values.to_numpy()
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [docs.values, pa.array(ends - sizes + start.as_py()), pa.array(sizes), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(shards: DataFrame) -> DataFrame:
    """For each document in ``shards`` (as ``write_shards`` left them):
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), all taken from
    the decoded matrices."""
    # One row per write partition, so this table is small at any corpus size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = shards.join(F.broadcast(parts), "part")
    return placed.select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "sizes", "ids").mapInArrow(
        _digests, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def encode_corpus(documents: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Write ``documents`` as shards (by default into a new folder below
    ``spark.checkpoint.dir``) and read them back as ``read_documents`` does."""
    spark = documents.sparkSession
    if path is None:
        shared_folder(spark)
        path = work_dir(spark, "token-shards")
    write_shards(documents, tokenizer_file, path)
    return read_documents(spark.read.parquet(path))
