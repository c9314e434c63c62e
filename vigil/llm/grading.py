"""Expected quality grades of documents, by ordinal regression.

One weight vector over hashed text features gives a text its level; ordered
thresholds cut the levels into grades (a cumulative-link model with the
logistic link). It yields a probability for every grade, so texts can be chosen
by expected grade or by the probability of reaching one.

Features are a text's words, their shapes (the kinds of their first and last
two characters) and the share of words that repeat the word before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import arrays

BITS = 16
#: The largest number of graded texts that a model learns from, on average.
MAX_TRAINING_TEXTS = 20_000
PASSES = 10
#: Shapes and repeats count this much more than single words.
SHAPE_WEIGHT = 4.0

#: Kinds of bytes: white space, lower case and non-ASCII letters, upper case, digits, sentence marks, other marks.
_KIND = np.array(
    [0 if s else 2 if 65 <= b < 91 else 3 if 48 <= b < 58 else 4 if chr(b) in ".,;:?'\"()-" else 5 if k else 1
     for b, (s, k) in enumerate(zip(arrays.IS_SPACE, arrays.IS_BREAK))]
)


def features(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers, places and values; places of a text may repeat."""
    found = arrays.words(texts)
    n = np.diff(found.bounds)
    text = np.repeat(np.arange(len(texts)), n)
    if not len(text):
        return text, text, np.zeros(0)
    kinds = _KIND[np.append(texts.data, 32)]
    ends = np.flatnonzero((kinds[:-1] > 0) & ((kinds[1:] == 0) | np.isin(np.arange(1, len(kinds)), texts.bounds)))
    shape = kinds[found.starts] + 6 * kinds[ends] + 36 * kinds[np.maximum(ends - 1, found.starts)]
    again = np.append(False, (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1]))
    last = (1 << BITS) - 1
    word = (found.hashes >> np.uint64(64 - BITS)).astype(np.int64) % (last - 216) + 216
    value = 1 / np.maximum(1, n)[text]
    damped = np.sqrt(value)  # or a few words would drown in a long text
    return (
        np.concatenate([text, text, text[again]]),
        np.concatenate([word, shape, np.full(again.sum(), last)]),
        np.concatenate([damped, SHAPE_WEIGHT * value, SHAPE_WEIGHT * value[again]]),
    )


@dataclass
class GradeModel:
    """Feature weights and ascending thresholds; grades count from 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, level: np.ndarray) -> np.ndarray:
        """For each level the probabilities of at least grade 1, 2, ..."""
        return 1 / (1 + np.exp(-np.clip(level[:, None] - self.thresholds, -35, 35)))


def _graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in arrays.chunks(batch.column("text")):
            text, place, value = features(texts)
            both, row = np.unique(text << BITS | place, return_inverse=True)
            value = np.bincount(row, value, len(both)).astype(np.float32)
            cut = np.searchsorted(both, np.arange(1, len(texts)) << BITS)
            places = np.split((both & ((1 << BITS) - 1)).astype(np.uint16), cut)
            part = batch.slice(first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("grade"), pa.array([p.tobytes() for p in places], pa.binary()),
                 pa.array([v.tobytes() for v in np.split(value, cut)], pa.binary())],
                ["doc_id", "grade", "places", "shares"],
            )


def _fitted(grades: int):
    """AdaGrad on single texts; the thresholds stay in order."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        rows.sort(key=lambda row: (arrays.mix(np.array([row[0]]).astype(np.uint64))[0], row[1:]))
        w, square = np.zeros(1 << BITS), np.full(1 << BITS, 1e-4)
        cuts, cut_square = np.linspace(-1, 1, grades - 1), np.full(grades - 1, 1.0)
        for _ in range(PASSES):
            for _, grade, places, shares in rows:
                at, x = np.frombuffer(places, np.uint16), np.frombuffer(shares, np.float32)
                level = w[at] @ x
                reach = np.concatenate([[1.0], 1 / (1 + np.exp(-np.clip(level - cuts, -35, 35))), [0.0]])
                above, below = reach[grade], reach[grade + 1]
                step = (above + below - 1) * x  # of the negative log probability
                square[at] += step * step
                w[at] -= 0.1 * step / np.sqrt(square[at])
                chance = max(above - below, 1e-9)
                for cut, change in ((grade - 1, above * (1 - above) / chance), (grade, -below * (1 - below) / chance)):
                    if 0 <= cut < grades - 1:
                        cut_square[cut] += change * change
                        cuts[cut] -= 0.1 * change / np.sqrt(cut_square[cut])
                cuts = np.maximum.accumulate(cuts)
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, np.arange(grades - 1) - grades + 1)), pa.array(np.append(w[used], cuts))],
            ["place", "weight"],
        )

    return fit


def fit_grades(documents: DataFrame, ratings: DataFrame, grades: int, max_texts: int = MAX_TRAINING_TEXTS) -> GradeModel:
    """Learn from ``documents`` (``doc_id``, ``text``) joined with ``ratings``
    (``doc_id``, ``grade`` from 0 to ``grades - 1``).

    Rows without an id or grade are left out; of several grades the lowest
    counts. Of more than ``max_texts`` rated documents a sample of about that
    size is used, chosen by a hash of the id. Without rated documents every
    text has the same level.
    """
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    share = min(1.0, max_texts / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    examples = documents.select("doc_id", "text").join(chosen.select("doc_id", F.col("grade").cast("int")), "doc_id")
    examples = examples.mapInArrow(_graded, "doc_id long, grade int, places binary, shares binary")
    model = examples.repartition(1).mapInArrow(_fitted(grades), "place long, weight double").toPandas()
    weights, cut = np.zeros(1 << BITS), model["place"] < 0
    weights[model["place"][~cut]] = model["weight"][~cut]
    return GradeModel(weights, model[cut].sort_values("place")["weight"].to_numpy())


def expected_grades(documents: DataFrame, model: GradeModel, text: Column | str = "text") -> DataFrame:
    """``documents`` with ``expected_grade`` and ``top_probability``, that of
    the highest grade, from the whole text. NULL and empty texts have level 0.
    Existing columns of these names are replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            levels = [np.zeros(0)]
            for _, texts in arrays.chunks(column):
                owner, place, value = features(texts)
                levels.append(np.bincount(owner, shared.value.weights[place] * value, len(texts)))
            reach = shared.value.at_least(np.concatenate(levels))
            yield pa.StructArray.from_arrays([pa.array(reach.sum(1)), pa.array(reach[:, -1])], ["mean", "top"])

    graded = documents.withColumn("expected_grade", F.arrow_udf(grade, "mean double, top double")(text))
    return graded.withColumn("top_probability", F.col("expected_grade.top")).withColumn(
        "expected_grade", F.col("expected_grade.mean")
    )
