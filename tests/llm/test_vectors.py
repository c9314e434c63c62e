"""Clusters and whitening of vectors, compared with numpy over all pairs."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm.clusters import VantageTree, clusters, distances
from vigil.llm.whitening import principal_directions, whitened

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int, n string"


def table(spark, vectors, parts=3):
    """Rows with further columns whose names the results also use."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "a", 1, "b") for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


ODD = [(900, None), (901, [1.0, None, 0.0]), (902, [1.0, math.nan, 0.0]), (903, [math.inf, 0.0, 0.0]), (904, [])]


@pytest.mark.parametrize("k", [1, 3, 4, 5, 60])
def test_tree_finds_the_nearest_centroid_and_the_smallest_of_equals(k):
    chance = np.random.default_rng(k)
    centroids = chance.integers(-3, 4, (k, 3))  # many ties and repeats
    vectors = chance.integers(-5, 6, (500, 3))
    number, away = VantageTree(centroids).nearest(vectors)
    expected = distances(vectors, centroids)
    assert (number == expected.argmin(axis=1)).all() and (away == expected.min(axis=1)).all()


def clusters_by_hand(kept, order, k, rounds):
    x = np.array([np.floor(1024 * np.array(v, np.float32).astype(float)) for _, v in kept]).astype(int)
    first = sorted(range(len(kept)), key=lambda i: (order(kept[i][0]), kept[i][0] is None, kept[i][0] or 0))[:k]
    centroids = x[first]
    for _ in range(rounds):
        near = distances(x, centroids).argmin(axis=1)
        centroids = np.array([x[near == c].sum(axis=0) // max(1, (near == c).sum()) if (near == c).any() else old for c, old in enumerate(centroids)])
    away = distances(x, centroids)
    near, away = away.argmin(axis=1), away.min(axis=1)
    return sorted(
        (i, int(c), int(d), int(away[near == c].sum()), int(away.sum()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for (i, _), c, d in zip(kept, near, away)
    )


@pytest.mark.parametrize("n", [2, 200])
def test_clusters(spark, n):
    chance = np.random.default_rng(5)
    kept = [(i, v) for i, v in enumerate(chance.normal(0, 1, (n, 3)).round(1).tolist())]
    kept += [(i + 1000, kept[0][1]) for i in range(n // 2)] + [kept[1]]  # one vector holds a third of the rows
    longer = [(905, [1.0, 2.0, 3.0, 4.0]), (906, [1.0, 2.0])]
    order = F.sha2(F.col("vec_id").cast("string"), 256)
    found = clusters(table(spark, kept + ODD + longer), order, k=5, rounds=4, size=3)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    expected = clusters_by_hand(kept, lambda i: hashlib.sha256(str(i).encode()).hexdigest(), 5, 4)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_rows_without_a_key_count(spark):
    found = clusters(table(spark, [(None, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0])]), F.col("vec_id"), k=1, rounds=2, size=3).collect()
    assert {(r.vec_id, r.cluster, r.distance) for r in found} == {(None, 0, 0), (1, 0, 0)}


def test_nothing_to_cluster_or_to_whiten(spark):
    for rows in ([], ODD):
        assert clusters(table(spark, rows), F.col("vec_id"), k=3, rounds=2, size=3).collect() == []
        assert whitened(table(spark, rows)).collect() == []


def test_principal_directions():
    chance = np.random.default_rng(2)
    rotation = np.linalg.qr(chance.normal(size=(30, 30)))[0]
    for spread in (np.linspace(9, 1, 30), np.r_[5, 5, 5, 5, np.ones(26)], np.r_[3, 2, np.zeros(28)], np.r_[1e6, 1, np.full(28, 0.5)]):
        rows = np.diag(spread) @ rotation
        deviations, directions = principal_directions(lambda v: rows.T @ (rows @ v), 30, 4)
        assert np.allclose(deviations, spread[:4], rtol=1e-9, atol=1e-6 * spread[0])
        assert np.allclose(directions.T @ directions, np.eye(4), atol=1e-12)
        found = np.linalg.norm(rows @ directions, axis=0)
        assert np.allclose(found, spread[:4], rtol=1e-9, atol=1e-6 * spread[0])


def test_whitening(spark):
    chance = np.random.default_rng(3)
    vectors = chance.normal(0, 1, (300, 6)) * [5, 4, 3, 2, 1, 1]
    kept = [(i, v) for i, v in enumerate(vectors.tolist())]
    kept += [(i + 1000, kept[0][1]) for i in range(150)] + [(2000, [0.5, 1.0])]  # a short one ends in zeros
    odd = [(i, v) for i, v in ODD if v != []]
    found = whitened(table(spark, kept + odd)).collect()

    x = np.array([np.floor(256 * np.array(v + [0] * (6 - len(v)), np.float32).astype(float)) for _, v in kept]).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    variances, directions = variances[::-1], directions[:, ::-1]
    expected = (x - sums / n) @ directions / np.sqrt(variances)
    place = {i: row for row, (i, _) in enumerate(kept)}
    assert len(found) == 4 * len(kept)
    signs = {}
    for r in found:
        row, c = place[r.vec_id], r.component - 1
        sign = signs.setdefault(c, np.sign(r.whitened * expected[row, c]))
        assert r.whitened == pytest.approx(sign * expected[row, c], abs=1e-9)
        assert (r.n, r.deviation) == (n, int(((n * x[row] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(variances[c] / variances.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_equal_vectors_have_no_component(spark):
    assert whitened(table(spark, [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0])])).collect() == []
    found = whitened(table(spark, [(1, [1.0, 2.0, 3.0]), (2, [2.0, 2.0, 3.0])])).collect()
    assert sorted((r.vec_id, r.component, r.deviation, abs(round(r.whitened, 9))) for r in found) == [(1, 1, 256**2, 1.0), (2, 1, 256**2, 1.0)]
