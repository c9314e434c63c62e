"""Whitening of vectors along their principal components.

Golub-Kahan-Lanczos bidiagonalisation of the centred rows X: products X v and
Xᵀ u alternate, and each new direction is made orthogonal to all earlier ones.
As many directions go together as components are wanted, so that components of
equal deviation are all found and X is read less often. The long vectors u are
never stored: each is X w for a short w. The products uᵀ X v form a small matrix
with blocks on and right above its diagonal; its singular values and vectors
give those of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import stored
from vigil.llm.vectors import matrix, sum_over_tasks, whole_numbers

#: A component is found when it misses this share of the largest deviation.
TOLERANCE = 1e-14
#: A variance below this share of the largest is rounding.
NO_VARIANCE = 1e-14


def _new_directions(block: np.ndarray, basis: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Directions that span ``block``, orthogonal to each other and to ``basis``.
    Where the block has fewer than columns, random ones join them."""
    found, lengths, _ = np.linalg.svd(block, full_matrices=False)
    found = found[:, : len(block) - basis.shape[1]]
    lacking = lengths[: found.shape[1]] <= NO_VARIANCE * lengths.max()
    found[:, lacking] = random.standard_normal((len(block), np.count_nonzero(lacking)))
    for _ in range(3):
        found = np.linalg.qr(found - basis @ (basis.T @ found))[0]
    return found


def principal_directions(product: Callable, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of rows X with ``size`` columns and
    their right singular vectors, as columns. ``product(V)`` is Xᵀ(X V)."""
    random = np.random.default_rng(1)
    wanted = min(wanted, size)
    v = _new_directions(random.standard_normal((size, wanted)), np.zeros((size, 0)), random)
    basis = v
    w, back = np.zeros((2, size, 0))  # for all u so far: u = X w, back = Xᵀ u
    small = np.zeros((0, v.shape[1]))
    while True:
        image = product(v)
        for _ in range(2):  # X v without its part along earlier u
            along = w.T @ image
            v, image = v - w @ along, image - back @ along
        squares, turn = np.linalg.eigh(v.T @ image)
        lengths = np.sqrt(np.where(squares > NO_VARIANCE * max(squares.max(), np.square(small).max(initial=0)), squares, 0))
        unit = turn * np.divide(1, lengths, out=np.zeros_like(lengths), where=lengths > 0)
        w, back, new = np.hstack([w, v @ unit]), np.hstack([back, image @ unit]), len(lengths)
        small = np.vstack([small, np.zeros((new, small.shape[1]))])
        small[-new:, -new:] = lengths[:, None] * turn.T

        rest = back[:, -new:]
        for _ in range(2):  # Xᵀ u without its part along earlier v
            rest = rest - basis @ (basis.T @ rest)
        left, deviations, right = np.linalg.svd(small)
        missing = np.linalg.norm(rest @ left[-new:, :wanted], axis=0)
        if basis.shape[1] == size or missing.max() <= TOLERANCE * deviations[0]:
            return deviations[:wanted], basis @ right[:wanted].T
        v = _new_directions(rest, basis, random)
        basis = np.hstack([basis, v])
        small = np.hstack([small, np.zeros((len(small), v.shape[1]))])
        small[-new:, -v.shape[1] :] = rest.T @ v


def _deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The sum of ``(n * x - sum) ** 2`` for each row; None beyond 64 bits."""
    most = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if len(sums) * most**2 < 1 << 63 else object
    exact = np.square(rows.astype(kind) * n - np.array(sums, kind)).sum(axis=1)
    return [int(x) if x < 1 << 63 else None for x in exact]


def whitened(table: DataFrame, components: int = 4, scale: int = 256, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Every vector of ``column`` along the main components of all: ``(key,
    component, n, deviation, whitened, explained, identity_error)``.

    An entry ``x`` counts as ``floor(scale * x)``, at most 2**27 either way;
    zeros fill up vectors that are shorter than others. Rows whose vector is NULL
    or holds a NULL, NaN or infinite entry have no result. Components are learned
    from each distinct vector once, ``n`` in all, and numbered from 1 by falling
    variance. Those without variance are left out, so vectors that are all equal
    have no result either. ``deviation`` is the sum of ``(n * x - sum) ** 2`` over
    the entries (NULL if it exceeds 64 bits), ``explained`` the component's share
    of the whole variance. ``identity_error`` tells how far the covariance of the
    whitened vectors is from the identity at most.
    """
    size = table.agg(F.max(F.size(column))).first()[0] or 0
    vectors = stored(whole_numbers(table, column, key, scale, max(size, 0)), "vectors")
    fitted = stored(vectors.select("vector").distinct(), "distinct_vectors")

    def count(rows: np.ndarray) -> np.ndarray:
        return np.append(rows.sum(axis=0), len(rows))

    *sums, n = sum_over_tasks(fitted, size, count, exact=True).tolist() or [0]
    mean = np.array(sums, float) / max(n, 1)

    def product(v: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return (centred.T @ (centred @ v)).ravel()

        return sum_over_tasks(fitted, size, part).reshape(v.shape)

    directions, variances, total, error = np.zeros((size, 0)), np.zeros(0), 1.0, 0.0
    if n > 1:
        found, directions = principal_directions(product, size, components)
        variances = np.square(found) / n
        real = variances > NO_VARIANCE * variances[0]
        directions, variances = directions[:, real], variances[real]
        total = sum_over_tasks(fitted, size, lambda rows: np.array([np.square(rows - mean).sum()]))[0] / n

    def along(rows: np.ndarray) -> np.ndarray:
        return (rows - mean) @ directions / np.sqrt(variances)

    if len(variances):
        squares = sum_over_tasks(fitted, size, lambda rows: (along(rows).T @ along(rows)).ravel())
        error = float(np.abs(squares.reshape(len(variances), -1) / n - np.eye(len(variances))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(variances)
        for batch in batches if k else ():
            rows = matrix(batch.column(1), size)
            m = len(rows)
            each = np.repeat(np.arange(m), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, n)), pa.array(_deviations(rows, n, sums), pa.int64()).take(pa.array(each)),
                    pa.array(along(rows).ravel()), pa.array(np.tile(variances / total, m)), pa.array(np.full(m * k, error)),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.mapInArrow(
        project, f"{key} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
