"""Keeping a keyed table current from its change feed, as a stream.

Each micro-batch merges its change rows into a per-key state (the winning
change seen so far: highest ``seq``, INSERT before DELETE) and publishes a new
snapshot: the last one, with the keys that the batch names brought up to date. Both are stored per
batch id, built from the previous committed batch, so the final snapshot does
not depend on how the feed was split into batches or in which order rows
arrived, and a replayed batch leaves everything unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.changes import materialize, merge_change_state
from vigil.sources.stores import BatchSink
from vigil.streaming.monitors import StreamRun, _start


def follow_changes(
    feed: DataFrame,
    initial: DataFrame,
    keys: Sequence[str],
    run: StreamRun,
    seq_col: str = "seq",
) -> DataFrame:
    """Apply every available micro-batch of ``feed`` and return the latest
    snapshot (columns of ``initial``)."""
    spark = feed.sparkSession
    image_cols = initial.columns
    states = BatchSink(spark, f"{run.output}/state")
    snapshots = BatchSink(spark, f"{run.output}/snapshots")
    state_schema = T.StructType(
        [initial.schema[k] for k in keys]
        + [
            T.StructField(
                "w",
                T.StructType(
                    [
                        T.StructField("seq", T.LongType()),
                        T.StructField("is_insert", T.BooleanType()),
                        T.StructField("image", initial.schema),
                    ]
                ),
            )
        ]
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        if snapshots.is_committed(batch_id):
            return
        previous = states.latest_before(batch_id)
        prior = None if previous is None else spark.read.schema(state_schema).parquet(states.path_of(previous))
        changes = batch.where(F.col(keys[0]).isNotNull())
        state = merge_change_state(prior, changes, keys, image_cols, seq_col)
        states.write(state, batch_id)
        merged = spark.read.schema(state_schema).parquet(states.path_of(batch_id))
        last = snapshots.latest_before(batch_id)
        current = initial if last is None else spark.read.schema(initial.schema).parquet(snapshots.path_of(last))
        # Only keys that this batch names can differ from the last snapshot.
        named = changes.select(*keys).distinct()
        snapshots.write(materialize(current, merged.join(named, list(keys), "left_semi"), keys), batch_id)

    _start(feed.writeStream.foreachBatch(each), run)
    last = snapshots.latest_before(1 << 62)
    if last is None:
        return initial
    return spark.read.schema(initial.schema).parquet(snapshots.path_of(last))
