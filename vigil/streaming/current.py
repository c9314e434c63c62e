"""A large table of current rows, kept up to date from a stream.

The table is partitioned by ranges of keys. A micro-batch reads and replaces only
the partitions that it has rows for, so its cost follows what changed and not the
size of the table. Every row tells which micro-batch wrote its partition last;
one that comes again after a restart passes over partitions that it had already
replaced, and counts no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.ranges import RANGE, range_start
from vigil.sources.partitions import replace_partitions
from vigil.sources.stores import MICRO_BATCH
from vigil.streaming.monitors import StreamRun, _start

#: Keys in a partition, at most.
KEYS_PER_PARTITION = 100_000


def merge_versions(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the ``columns`` of the row that is last by ``order``, and the
    sum of ``n_rows``. Merging in any order and split gives the same."""
    last = F.max(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.struct(*columns).alias("row")))
    return rows.groupBy(key).agg(last.alias("last"), F.sum("n_rows").alias("n_rows")).select("last.row.*", "n_rows")


def follow_current(
    stream: DataFrame, key: str, order: list[str], table: str, run: StreamRun, width: int = KEYS_PER_PARTITION
) -> DataFrame:
    """Apply everything available in ``stream`` to the catalog table ``table`` and
    return its rows: for each integer ``key`` the row that is last by ``order``,
    with ``n_rows``, how many rows of the key have arrived."""
    spark, columns = stream.sparkSession, stream.columns

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession  # a stream has a session of its own, which knows the table's newest files
        new = batch.withColumn("n_rows", F.lit(1).cast("long")).withColumn(RANGE, range_start(key, width))
        if spark.catalog.tableExists(table):
            touched = [r[0] for r in new.select(RANGE).distinct().collect()]
            stored = spark.table(table).where(F.col(RANGE).isin(touched))
            done = stored.where(F.col(MICRO_BATCH) == batch_id).select(RANGE).distinct()
            new = new.join(F.broadcast(done), RANGE, "left_anti").select(*columns, "n_rows", RANGE)
            pending = stored.where(F.col(MICRO_BATCH) != batch_id)
            new = new.unionByName(pending.select(*new.columns))
        merged = merge_versions(new, key, order, columns).withColumn(MICRO_BATCH, F.lit(batch_id).cast("long"))
        replace_partitions(merged.withColumn(RANGE, range_start(key, width)), table, RANGE)

    _start(stream.writeStream.foreachBatch(each), run)
    if not spark.catalog.tableExists(table):  # nothing has arrived yet
        return spark.createDataFrame([], stream.schema.add("n_rows", "long"))
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*columns, "n_rows")
