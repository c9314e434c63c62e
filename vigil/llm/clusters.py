"""Clusters of vectors around centroids, in whole numbers.

Each round puts the centroids into a vantage-point tree and broadcasts it. A
vector looks at the most promising branch first and skips those that cannot
hold a nearer centroid. Distances at the nodes are exact integers, so results
don't depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import stored
from vigil.llm.vectors import matrix, sum_over_tasks, whole_numbers

#: Centroids in a leaf, at most.
LEAF = 4
#: Lower bounds that a search holds at once.
OPEN_BOUNDS = 1 << 22
#: Square roots are rounded; bounds give way by this share, so that a centroid at
#: the same distance is never skipped.
SLACK = 1e-12


@dataclass
class Node:
    """Centroids to compare with, and the branches below with the nearest and
    the farthest distance between their centroids and this node's first one."""

    numbers: np.ndarray
    branches: list[tuple[int, float, float]] = field(default_factory=list)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all centroids."""
    return np.stack([np.square(vectors - centroid).sum(axis=1) for centroid in centroids], axis=1)


class VantageTree:
    """A vantage-point tree over centroids (whole numbers)."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids, self.nodes = centroids, []
        self._grow(np.arange(len(centroids)))

    def _grow(self, numbers: np.ndarray) -> int:
        at = len(self.nodes)
        if len(numbers) <= LEAF:
            self.nodes.append(Node(numbers))
            return at
        vantage, others = numbers[:1], numbers[1:]
        self.nodes.append(Node(vantage))
        away = np.sqrt(distances(self.centroids[others], self.centroids[vantage])[:, 0])
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            branch = self._grow(np.sort(others[half]))
            self.nodes[at].branches.append((branch, away[half].min(), away[half].max()))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smallest number among equally
        near ones, and its squared distance."""
        step = max(1, OPEN_BOUNDS // len(self.nodes))
        found = [self._nearest(vectors[i : i + step]) for i in range(0, len(vectors), step)]
        numbers, away = zip(*found) if found else ((np.zeros(0, np.int64),), (np.zeros(0, np.int64),))
        return np.concatenate(numbers), np.concatenate(away)

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), len(self.centroids), np.int64)
        away = np.full(len(vectors), np.iinfo(np.int64).max)
        # The least distance that each vector can have to the centroids of a node
        # whose turn may come.
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            turn = bounds[searching].argmin(axis=1)
            bound = bounds[searching, turn]
            going = np.isfinite(bound) & (bound <= np.sqrt(away[searching]))
            searching, turn = searching[going], turn[going]
            bounds[searching, turn] = np.inf
            for at in np.unique(turn):
                self._visit(self.nodes[at], vectors, searching[turn == at], best, away, bounds)
        return best, away

    def _visit(self, node: Node, vectors, rows, best, away, bounds) -> None:
        exact = distances(vectors[rows], self.centroids[node.numbers])
        first = exact.argmin(axis=1)
        number, distance = node.numbers[first], exact[np.arange(len(rows)), first]
        better = (distance < away[rows]) | ((distance == away[rows]) & (number < best[rows]))
        best[rows[better]], away[rows[better]] = number[better], distance[better]
        to_vantage = np.sqrt(exact[:, 0])
        for branch, near, far in node.branches:
            bound = np.maximum(to_vantage - far, near - to_vantage) - SLACK * (to_vantage + far)
            bounds[rows, branch] = np.maximum(bound, 0)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids as the floor of the mean of their vectors; those without any stay."""
    k, size = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def sums(rows: np.ndarray) -> np.ndarray:
        number, _ = tree.value.nearest(rows)
        total = np.zeros((k, size + 1), np.int64)
        for centroid in np.unique(number):
            mine = rows[number == centroid]
            total[centroid] = *mine.sum(axis=0), len(mine)
        return total.ravel()

    total = sum_over_tasks(vectors, size, sums, exact=True).reshape(k, size + 1)
    tree.unpersist()
    return np.array([row[:-1] // row[-1] if row[-1] else old for row, old in zip(total, centroids)], np.int64)


def _described(centroid: Sequence[int]) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def clusters(
    table: DataFrame, order: Column, k: int, rounds: int, size: int, scale: int = 1024, key: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """Assign every vector of ``column`` to one of ``k`` centroids: ``(key,
    cluster, distance, cluster_inertia, inertia, centroid_sha256)``.

    Vectors with exactly ``size`` entries, all of them finite, take part; other
    rows have no result. An entry ``x`` counts as ``floor(scale * x)``, at most
    2**27 either way. The first ``k`` vectors by ``order`` are the first
    centroids, equal ones by key and vector; with fewer vectors there are fewer
    centroids. Each of ``rounds`` rounds assigns all vectors and moves each
    centroid to the floor of its vectors' mean. Rows that repeat a key, or have
    none, count like any other. Distances are squared; ``inertia`` is their sum.
    """
    spark = table.sparkSession
    fitting = table.where(F.size(column) == size)
    vectors = stored(whole_numbers(fitting, column, key, scale, size), "vectors")
    seeds = vectors.orderBy(order.asc_nulls_last(), F.col(key), "vector").limit(k).collect()
    centroids = np.array([np.frombuffer(r.vector, "<i8") for r in seeds], np.int64).reshape(-1, size)
    for _ in range(rounds if seeds else 0):
        moved = _moved(vectors, centroids)
        if (moved == centroids).all():  # further rounds would repeat this one
            break
        centroids = moved
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, away = tree.value.nearest(matrix(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(away)], [key, "cluster", "distance"])

    kind = vectors.schema[key].dataType.simpleString()
    assigned = stored(vectors.mapInArrow(assign, f"{key} {kind}, cluster int, distance long"), "clusters")
    sums = {r.cluster: int(r.sum) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    rows = [(c, n, sum(sums.values()), _described(centroids[c].tolist())) for c, n in sums.items()]
    # One row per centroid.
    found = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(found), "cluster").select(key, "cluster", "distance", *found.columns[1:])
