"""Change capture for keyed tables.

* :func:`table_changes` derives insert, delete and update rows from two
  snapshots;
* :func:`apply_changes` applies a batch of change rows to a snapshot;
* :func:`merge_change_state` / :func:`materialize` split application in two
  so a stream can keep, per key, the winning change seen so far.

An update is a DELETE of the old image plus an INSERT of the new one, both
with ``is_update`` true. When change rows carry a commit sequence (``seq``),
only the rows at each key's highest sequence count and an INSERT beats a
DELETE at the same sequence, so the result does not depend on row order or
on how rows are split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.sources.schemas import DELETE, INSERT


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def table_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], compare: Sequence[str] | None = None
) -> DataFrame:
    """Change rows that turn ``before`` into ``after``.

    Keys only in ``after`` give an INSERT of the new image, keys only in
    ``before`` a DELETE of the old one, both with ``is_update`` false. Keys on
    both sides whose compared columns differ (NULL equal to NULL) give a DELETE
    of the old image and an INSERT of the new one with ``is_update`` true.
    Unchanged keys give nothing. Keys must be unique within each snapshot.

    One null-safe full outer join on the keys: each side is shuffled once.
    Output: the table's columns plus ``action`` and ``is_update``.
    """
    columns = after.columns
    compare = list(compare) if compare is not None else [c for c in columns if c not in keys]
    b = before.select(*keys, F.struct(*columns).alias("__old"), F.struct(*compare).alias("__old_cmp"))
    a = after.select(
        *[F.col(k).alias(f"__a_{k}") for k in keys],
        F.struct(*columns).alias("__new"),
        F.struct(*compare).alias("__new_cmp"),
    )
    j = b.join(a, _null_safe(b, a, keys, "__a_"), "full_outer")

    def image(col: str, action: str, update: bool) -> Column:
        return F.struct(F.col(col).alias("row"), F.lit(action).alias("action"), F.lit(update).alias("is_update"))

    changed = ~F.col("__old_cmp").eqNullSafe(F.col("__new_cmp"))
    # NULL (no rows) for unchanged keys, else the images to emit.
    emitted = F.when(
        F.col("__old").isNull() | F.col("__new").isNull() | changed,
        (
            F.when(F.col("__old").isNull(), F.array(image("__new", INSERT, False)))
            .when(F.col("__new").isNull(), F.array(image("__old", DELETE, False)))
            .otherwise(F.array(image("__old", DELETE, True), image("__new", INSERT, True)))
        ),
    )
    out = j.where(emitted.isNotNull()).select(F.explode(emitted).alias("c"))
    return out.select("c.row.*", "c.action", "c.is_update")


def valid_changes(changes: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Change rows with an exact INSERT or DELETE action and non-NULL keys."""
    ok = F.col("action").isin(INSERT, DELETE)
    for k in keys or []:
        ok = ok & F.col(k).isNotNull()
    return changes.where(ok)


def merge_change_state(
    state: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    image_cols: Sequence[str],
    seq_col: str | None = "seq",
) -> DataFrame:
    """Per key, the winning change among ``state`` and ``changes``.

    The winner has the highest ``seq`` (when present); at equal ``seq`` an
    INSERT beats a DELETE, and remaining ties are broken by the image itself
    so the choice is deterministic. The state has one row per key:
    ``(*keys, w)`` where ``w = struct(seq, is_insert, image)``. Merging is an
    associative ``max``, computed with partial aggregation.
    """
    seq = F.col(seq_col).cast("long") if seq_col and seq_col in changes.columns else F.lit(0).cast("long")
    candidate = F.struct(
        seq.alias("seq"),
        (F.col("action") == INSERT).alias("is_insert"),
        F.struct(*image_cols).alias("image"),
    )
    fresh = valid_changes(changes).select(*keys, candidate.alias("w"))
    both = fresh if state is None else state.select(*keys, "w").unionByName(fresh)
    return both.groupBy(*keys).agg(F.max("w").alias("w"))


def materialize(current: DataFrame, state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a change state to ``current``: keys the state does not name keep
    all their rows; a key whose winner is an INSERT has exactly that row; a
    key whose winner is a DELETE has none (deleting an unknown key does
    nothing)."""
    touched = state.select(*[F.col(k).alias(f"__s_{k}") for k in keys])
    kept = current.join(touched, _null_safe(current, touched, keys, "__s_"), "left_anti")
    inserted = state.where(F.col("w.is_insert")).select("w.image.*")
    return kept.unionByName(inserted.select(*current.columns))


def apply_changes(
    current: DataFrame, changes: DataFrame, keys: Sequence[str], seq_col: str | None = "seq"
) -> DataFrame:
    """The snapshot after applying a batch of change rows.

    INSERT creates or replaces the row of its key, DELETE removes it, other
    actions are ignored, and deleting an unknown key does nothing. Within the
    batch an INSERT beats a DELETE of the same key; with a ``seq`` column,
    only each key's highest sequence counts. Applying the same batch twice
    gives the same result, and an empty batch returns ``current``.
    """
    state = merge_change_state(None, changes, keys, current.columns, seq_col)
    return materialize(current, state, keys)
