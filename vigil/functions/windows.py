"""Ordered windows over keys that may be hot.

A window partitioned by a key sends all rows of that key to one task, so one
check with a third of all runs would make one task do a third of the work.
:func:`segmented` sorts all rows by key and ordering column into ranges of about
``rows_per_segment`` rows, whatever the values are, and hands each segment the
last ``k`` rows of the segments before it. A window partitioned by (key,
segment) whose frame reaches at most ``k`` rows back then gives exactly the
result of the per-key window, with a hot key's work spread over many tasks. A
key that lies in one range stays a single segment and receives nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import reliable_checkpoint

SEGMENT = "__seg"
CARRIED = "__carried"


def segmented(df: DataFrame, key: Sequence[str], order: str, k: int, rows_per_segment: int = 100_000) -> DataFrame:
    """``df`` with columns ``__seg`` and ``__carried``, plus carried-in rows.

    For every (key, segment) the last ``k`` rows (by ``order``) of the key's
    earlier segments are added with ``__carried`` true and ``__seg`` set to
    the receiving segment. Apply a window ``partitionBy(*key, "__seg")
    .orderBy(order)`` whose frame looks at most ``k`` rows back, then keep
    rows with ``__carried`` false. ``order`` must be unique within a key.
    """
    key = list(key)
    segments = max(1, -(-df.count() // rows_per_segment))
    ranged = df.repartitionByRange(segments, *key, order).withColumn(SEGMENT, F.spark_partition_id().cast("long"))
    # The ranges feed the rows and the segment tails.
    rows = reliable_checkpoint(ranged).withColumn(CARRIED, F.lit(False))
    cols = [c for c in rows.columns if c not in key and c not in (SEGMENT, CARRIED)]

    # The last k rows of every segment, with the segment's position among the
    # key's segments; the position window is sized by the number of
    # segments, not rows.
    if k == 1:
        last = rows.groupBy(*key, SEGMENT).agg(F.max(F.struct(order, *[c for c in cols if c != order])).alias("__t"))
        tails = last.select(*key, SEGMENT, "__t.*")
    else:
        rank = F.row_number().over(Window.partitionBy(*key, SEGMENT).orderBy(F.col(order).desc()))
        tails = rows.withColumn("__r", rank).where(F.col("__r") <= k).drop("__r", CARRIED)
    position = F.dense_rank().over(Window.partitionBy(*key).orderBy(SEGMENT))
    tails = tails.withColumn("__pos", position)
    segs = tails.select(*key, SEGMENT, "__pos").distinct()

    shifted = tails.withColumn("__off", F.explode(F.sequence(F.lit(1), F.lit(k))))
    shifted = shifted.withColumn("__to", F.col("__pos") + F.col("__off"))
    receivers = segs.select(*key, F.col(SEGMENT).alias("__into"), F.col("__pos").alias("__to"))
    carried = shifted.join(receivers, [*key, "__to"])
    if k > 1:
        newest = F.row_number().over(Window.partitionBy(*key, "__into").orderBy(F.col(order).desc()))
        carried = carried.withColumn("__r", newest).where(F.col("__r") <= k)
    carried = carried.select(*key, *cols, F.col("__into").alias(SEGMENT), F.lit(True).alias(CARRIED))
    return rows.unionByName(carried.select(*rows.columns))
