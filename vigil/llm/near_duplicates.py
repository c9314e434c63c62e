"""Groups of near-duplicate documents, by a multi-index Hamming join.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``threshold``. A document's signature has 64 symbols,
each the lowest 16 bits of one minimum hash, so two documents differ in about
``64 * (1 - similarity)`` symbols. The signature is cut into 14 chunks. If two
signatures differ in at most 27 symbols, some chunk has at most one differing
symbol (pigeonhole), so each chunk is indexed once for each symbol left out:
every pair within that distance shares an index key. At a similarity of 0.75,
27 or fewer symbols differ with probability 0.999.

Pairs found are confirmed on the full shingle sets. Documents with equal sets
are one node from the start. Groups that share a key are not expanded into all
pairs: members are first compared with the most central of them, the one that
shares most keys with others. Of what that leaves apart, most are texts around a
common passage: alike enough to share keys, but not to be linked. Those are
compared only if they also share one of their rarest shingles, early enough that
the shingles from there on can reach the threshold (prefix filtering, which
loses no pair).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import arrays
from vigil.llm.components import components
from vigil.llm.tables import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.75
SYMBOLS = 64
MAX_DISTANCE = 27
#: One differing symbol is allowed in each of these chunks.
CHUNKS = np.array_split(np.arange(SYMBOLS), (MAX_DISTANCE + 1) // 2)

#: Ratio between classes of set sizes that are compared with each other.
SIZE_STEP = 1.03

_U = np.uint64


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``SYMBOLS`` 16-bit symbols for each non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    rows = np.empty((len(sets), SYMBOLS), _U)
    for i, factor in enumerate(arrays.seeds(SYMBOLS, 3)):
        rows[:, i] = np.minimum.reduceat(values * factor, starts)
    return (arrays.mix(rows) >> _U(48)).astype(np.uint16)


def index_keys(signature: np.ndarray) -> np.ndarray:
    """For each signature a key for each chunk and each symbol left out of it."""
    terms = arrays.mix(signature.astype(_U) + (np.arange(SYMBOLS, dtype=_U) << _U(16)))
    whole = np.concatenate([np.repeat(terms[:, c].sum(1, dtype=_U)[:, None], len(c), 1) for c in CHUNKS], 1)
    return arrays.mix(whole - terms + np.arange(SYMBOLS, dtype=_U))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in arrays.chunks(batch.column("text")):
            sets = list(arrays.shingle_sets(arrays.words(texts), SHINGLE_WORDS))
            sizes = np.array([len(s) for s in sets])
            symbols = np.zeros((len(sets), SYMBOLS), np.uint16)
            if sizes.any():
                symbols[sizes > 0] = signatures([s for s in sets if len(s)])
            sums = np.array([[s.sum(dtype=_U), (s * s).sum(dtype=_U)] for s in sets], _U).view(np.int64)
            packed = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(2 * SYMBOLS), len(sets), [None, pa.py_buffer(symbols.tobytes())]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), pa.array(sizes, pa.int64()), pa.array(sums[:, 0]),
                 pa.array(sums[:, 1]), packed.cast(pa.binary())],
                ["doc_id", "n_shingles", "sum1", "sum2", "signature"],
            )


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, len(batch), 4096):
            part = batch.slice(lo, 4096)
            signature = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
            nodes = np.repeat(part.column("node").to_numpy(), SYMBOLS)
            keys = index_keys(signature).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes)], ["key", "node"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in arrays.chunks(batch.column("text")):
            sets = list(arrays.shingle_sets(arrays.words(texts), SHINGLE_WORDS))
            bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(first, len(sets)), pa.ListArray.from_arrays(pa.array(bounds), values)],
                ["node", "shingles"],
            )


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures differ in at most ``MAX_DISTANCE`` symbols."""
    for batch in batches:
        a, b = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, SYMBOLS) for c in ("sa", "sb")
        )
        yield batch.select(["a", "b"]).filter(pa.array((a != b).sum(1) <= MAX_DISTANCE))


def _shingles(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """The full shingle sets of ``nodes``."""
    texts = documents.select(F.col("doc_id").alias("node"), "text").join(nodes, "node", "left_semi")
    return texts.mapInArrow(_full_sets, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    signature = nodes.select("node", "signature")
    pairs = (
        pairs.join(signature.select(F.col("node").alias("a"), F.col("signature").alias("sa")), "a")
        .join(signature.select(F.col("node").alias("b"), F.col("signature").alias("sb")), "b")
        .mapInArrow(_near, "a long, b long")
    )
    pairs = stored(pairs, "near-pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = stored(_shingles(documents, wanted), "shingle-sets")
    a, b = F.col("x"), F.col("y")
    shared = F.size(F.array_intersect(a, b))
    joined = (
        pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        .where(shared * 100 >= (F.size(a) + F.size(b) - shared) * round(100 * threshold))
    )
    return joined.select("a", "b").distinct()


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``; other columns
    are ignored): ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    linked to it, directly or through others) and ``kept`` (whether that is
    the document itself).

    NULL and empty texts and texts without words have no shingles and stay
    alone. Rows without an id stay alone too, with a NULL ``component_id``, and
    are kept. Rows that repeat an id are one document: their links add up.
    """
    if not 0.58 <= threshold <= 1:
        raise ValueError("signatures are compared up to a distance that fits similarities from 0.58")
    same = ["n_shingles", "sum1", "sum2"]
    sketches = stored(
        documents.select("doc_id", "text").mapInArrow(
            _sketches, "doc_id long, n_shingles long, sum1 long, sum2 long, signature binary"
        ),
        "sketches",
    )
    usable = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    nodes = stored(
        usable.groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "nodes"
    )
    keys = nodes.select("node", "signature").mapInArrow(_indexed, "key long, node long")
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n"))
    # Merged, not broadcast: the shared keys grow with the documents.
    shared = shared.where("first < last").select("key", "n").hint("merge")
    members = stored(keys.join(shared, "key"), "key-members")
    central = members.groupBy("node").agg(F.sum("n").alias("mates"))
    heads = members.join(central, "node").groupBy("key").agg(F.max_by("node", F.struct("mates", "node")).alias("head"))
    headed = stored(
        members.join(heads, "key").where("node != head").groupBy("node", "head").agg(F.count("*").alias("keys")), "heads"
    )

    # Each document against the head that it shares most keys with, then
    # against its other heads, then whatever shares a key and is still apart.
    best = headed.groupBy("node").agg(F.max_by("head", F.struct("keys", "head")).alias("head"))
    links = stored(_confirmed(_pairs(best), nodes, documents, threshold), "links")
    more = _confirmed(_apart_from_heads(headed, components(links)), nodes, documents, threshold)
    links = stored(links.unionByName(more), "links")
    group = stored(components(links), "groups")
    rare = _rare_shingles(_shingles(documents, _in_split_keys(members, group)), threshold)
    more = _confirmed(_still_apart(rare, group, threshold), nodes, documents, threshold)
    links = stored(links.unionByName(more), "links")
    # Equal ids with different sets are one document.
    repeated = usable.join(nodes, same).groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    group = components(links.unionByName(repeated.where("a < b").select("a", "b")))

    found = (
        sketches.join(nodes.select(*same, "node"), same, "left")
        .join(group, "node", "left")
        .withColumn("component_id", F.coalesce("component", "node", "doc_id"))
    )
    component: Column = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()


def _apart_from_heads(headed: DataFrame, group: DataFrame) -> DataFrame:
    """Documents and heads that are in different components."""
    of_head = group.select(F.col("node").alias("head"), F.col("component").alias("of_head"))
    both = headed.join(group, "node", "left").join(of_head, "head", "left")
    return _pairs(both.where(F.coalesce("component", "node") != F.coalesce("of_head", "head")))


def _in_split_keys(members: DataFrame, group: DataFrame) -> DataFrame:
    """Documents that share a key with another component."""
    placed = members.join(group, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(split.where("low < high"), "key").select("node").distinct()


def _rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles (``key``) of each set, with the set's size and the
    number of its shingles that are not rarer (``rest``).

    Two similar sets, both sorted from rare to common, have their first shared
    shingle where ``rest`` is still at least ``threshold`` of the size. Shingles
    of one set only come first and are counted, not returned.
    """
    sets = stored(sets, "shingle-sets")
    each = sets.select("node", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("key"))
    shared = each.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").hint("merge")
    sorted_sets = (
        each.join(shared, "key").groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key")), asc=False).alias("found"))
    )
    ranked = sorted_sets.select("node", "n_shingles", F.posexplode("found").alias("place", "at"))
    rest = F.col("place") + 1
    return ranked.where(rest * 100 >= F.col("n_shingles") * round(100 * threshold)).select(
        F.col("at.key").alias("key"), "node", "n_shingles", rest.alias("rest")
    )


def _size_class(n: Column) -> Column:
    """Sizes that differ by about ``SIZE_STEP`` have the same class."""
    return F.floor(F.log(n) / math.log(SIZE_STEP)).cast("int")


def _still_apart(members: DataFrame, group: DataFrame, threshold: float) -> DataFrame:
    """Pairs that share a rare shingle but no component.

    If that is the first shared shingle of two sets, they share at most ``rest``
    shingles, which bounds the sizes that a similar set can have. The larger set
    of a pair looks for the smaller one by shingle and size class, so sets around a
    common passage that is too short to link them never meet. For each shingle the
    members of the most common component are compared with the others only.
    """
    percent = round(100 * threshold)
    component = F.coalesce("component", "node").alias("component")
    placed = stored(members.join(group, "node", "left").select(*members.columns, component), "placed")
    split = (
        placed.groupBy("key", "component").count()
        .groupBy("key").agg(F.max(F.struct("count", "component")).alias("most"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("key", F.col("most.component").alias("common"))
    )
    placed = placed.join(split, "key").withColumn("in_common", F.col("component") == F.col("common")).drop("common")
    smaller = placed.withColumn("size_class", _size_class(F.col("n_shingles")))
    least = F.ceil(F.col("n_shingles") * percent / 100)
    most = F.least("n_shingles", F.floor(F.col("rest") * (100 + percent) / percent) - F.col("n_shingles"))
    larger = placed.where(least <= most).select(
        "key", F.col("node").alias("x"), F.col("component").alias("cx"), F.col("n_shingles").alias("nx"),
        F.col("rest").alias("rx"), "in_common", F.explode(F.sequence(_size_class(least), _size_class(most))).alias("size_class"),
    )
    facing = F.when(F.col("in_common"), F.array(F.lit(False))).otherwise(F.array(F.lit(True), F.lit(False)))
    larger = larger.withColumn("in_common", F.explode(facing))
    shared = F.least("rest", "rx")
    near = shared * 100 >= (F.col("n_shingles") + F.col("nx") - shared) * percent
    pairs = larger.join(smaller, ["key", "size_class", "in_common"]).where(
        (F.col("component") != F.col("cx")) & (F.col("n_shingles") <= F.col("nx")) & near
    )
    return pairs.select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct()
