"""Toxicity of documents, by FTRL-proximal logistic regression.

Features are the words of a text, its word pairs and triples, and the pairs
that skip one word, hashed into ``2 ** BITS`` places; each counts once per
text. FTRL-proximal keeps a learning rate for every coordinate and its L1 term
leaves a weight at exactly zero until several texts call for it, so the model is a short list of places and
weights that goes to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import arrays

BITS = 20
#: Word distances that make a feature together with the word itself.
PATTERNS = ((), (1,), (2,), (1, 2))
#: The largest number of labelled texts that a model learns from, on average.
MAX_TRAINING_TEXTS = 20_000


def _places(found: arrays.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed places and the text each belongs to, for each pattern."""
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    for i, steps in enumerate(PATTERNS):
        last = max(steps, default=0)
        places = (arrays.grams(found.hashes, *steps, stream=10 + i) >> np.uint64(64 - BITS)).astype(np.int32)
        owner = text[: len(places)]
        inside = owner == text[last:]
        yield places[inside], owner[inside]


@dataclass
class Ftrl:
    """The state of FTRL-proximal for logistic loss; see ``learn``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    z: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS) + 1))
    n: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS) + 1))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, places: np.ndarray, label: int) -> None:
        """One step on a text's distinct places; the last place is the bias."""
        w = self.weights(places)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[places]
        self.z[places] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[places] = n + gradient**2


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in arrays.chunks(batch.column("text")):
            places, owner = map(np.concatenate, zip(*_places(arrays.words(texts, punctuation_breaks=True))))
            both = np.unique(owner.astype(np.int64) << BITS | places)
            cut = np.searchsorted(both, np.arange(len(texts)) << BITS)
            rows = np.split((both & ((1 << BITS) - 1)).astype(np.int32), cut[1:])
            part = batch.slice(first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["doc_id", "label", "places"],
            )


def _fitted(passes: int):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Places stay in the buffers that they came in; copies would double the memory.
        examples = [
            (doc_id.as_py(), label.as_py(), places.as_buffer()) for batch in batches for doc_id, label, places in zip(*batch.columns)
        ]
        # An order that depends on the rows alone, so that reruns agree.
        examples.sort(key=lambda row: (arrays.mix(np.array([row[0]]).astype(np.uint64))[0], row[1], zlib.crc32(row[2])))
        model = Ftrl()
        for _ in range(passes):
            for _, label, places in examples:
                model.learn(np.append(np.frombuffer(places, np.int32), 1 << BITS), label)
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["place", "weight"])

    return fit


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS, passes: int = 10
) -> dict[int, float]:
    """Weights by place, learned from ``documents`` (``doc_id``, ``text``)
    joined with ``labels`` (``doc_id``, ``toxic``).

    Rows without an id or a label are left out; of several labels the highest
    counts. Of more than ``max_texts`` labelled documents a sample of about
    that size is used, chosen by a hash of the id. Without any labelled
    document there are no weights, and every text scores 0.5.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    labelled = labelled.agg((F.max("toxic") > 0).cast("int").alias("label"))
    share = min(1.0, max_texts / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    examples = documents.select("doc_id", "text").join(chosen, "doc_id")
    places = examples.mapInArrow(_examples, "doc_id long, label int, places binary")
    model = places.repartition(1).mapInArrow(_fitted(passes), "place long, weight double")
    return {row.place: row.weight for row in model.collect()}


def toxicity(documents: DataFrame, weights: dict[int, float], text: str = "text") -> DataFrame:
    """``documents`` with a column ``score``: the probability of being toxic,
    from the whole text alone. NULL and empty texts get the model's base rate.
    An existing column ``score`` is replaced."""
    table = np.zeros((1 << BITS) + 1)
    table[list(weights)] = list(weights.values())
    places = np.flatnonzero(table)
    compact = documents.sparkSession.sparkContext.broadcast((places, table[places]))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        places, values = compact.value
        weight = np.zeros((1 << BITS) + 1)
        weight[places] = values
        for column in batches:
            out = [np.zeros(0)]
            for _, texts in arrays.chunks(column):
                total = np.full(len(texts), weight[-1])
                found = [(p[hit], o[hit]) for p, o in _places(arrays.words(texts, punctuation_breaks=True)) for hit in [weight[p] != 0]]
                place, owner = map(np.concatenate, zip(*found))
                both = np.unique(owner.astype(np.int64) << BITS | place)
                np.add.at(total, both >> BITS, weight[both & ((1 << BITS) - 1)])
                out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pa.array(np.concatenate(out))

    scored = F.arrow_udf(score, "double")
    return documents.withColumn("score", scored(F.col(text)))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the rows kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))
