"""Judging new load batches against all earlier ones.

The keys landed so far are stored with the first batch that held each, in
partitions of neighbouring keys. A new batch reads only the partitions that its
own keys fall into, and adds the keys that are new. Rows of earlier batches are
never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import KO, OK
from vigil.operators.ranges import RANGE, range_start
from vigil.session import reliable_checkpoint

#: Keys in a partition of the stored ones, at most.
KEYS_PER_PARTITION = 10_000_000


def judge_batches(rows: DataFrame, key: str, batch: str, store: str, width: int = KEYS_PER_PARTITION) -> DataFrame:
    """``(batch, result, n_keys, n_known, n_repeated)`` for every batch in
    ``rows``: its distinct keys, those that a lower batch also holds, and those on
    several of its rows. A batch without either is OK.

    ``store`` is the folder of the stored keys (integers). Judging a batch again
    gives the same row and stores nothing new. Stored batches count wherever they
    have a lower number, so batches may also arrive out of order; verdicts already
    given stay as they were.
    """
    spark = rows.sparkSession
    schema = T.StructType([rows.schema[key], T.StructField("first", T.LongType()), T.StructField(RANGE, T.LongType())])
    # Missing at first; writing no rows creates it.
    spark.createDataFrame([], schema).write.mode("append").partitionBy(RANGE).parquet(store)

    counts = rows.groupBy(key, F.col(batch).cast("long").alias(batch)).agg(F.count(F.lit(1)).alias("n"))
    counts = reliable_checkpoint(counts.withColumn(RANGE, range_start(key, width).cast("long")))
    touched = [r[0] for r in counts.select(RANGE).distinct().collect()]
    known = spark.read.schema(schema).parquet(store).where(F.col(RANGE).isin(touched))
    known = known.groupBy(key, RANGE).agg(F.min("first").alias("first"))

    lowest = F.min(batch).over(Window.partitionBy(key, RANGE))
    joined = reliable_checkpoint(counts.join(known, [key, RANGE], "left").withColumn("lowest", lowest))
    new = joined.where((F.col(batch) == F.col("lowest")) & (F.col("first").isNull() | (F.col("lowest") < F.col("first"))))
    new.select(key, F.col("lowest").alias("first"), RANGE).write.mode("append").partitionBy(RANGE).parquet(store)

    earlier = F.least("lowest", "first") < F.col(batch)
    judged = joined.groupBy(batch).agg(
        F.count(F.lit(1)).alias("n_keys"), F.count_if(earlier).alias("n_known"), F.count_if(F.col("n") > 1).alias("n_repeated")
    )
    result = F.when((F.col("n_known") == 0) & (F.col("n_repeated") == 0), OK).otherwise(KO)
    return judged.select(batch, result.alias("result"), "n_keys", "n_known", "n_repeated")
