"""Publishing landed rows for others: only what passed its checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.columns import OK, utc_date
from vigil.operators.keys import columns_digest
from vigil.plans.landing import batch_row_counts
from vigil.session import reliable_checkpoint, use_utc
from vigil.sources.partitions import drop_partitions, new_table, partition_values, replace_partitions
from vigil.sources.schemas import DELETE, INSERT
from vigil.sources.tables import read_table

# Why a batch is held back, in the order they are tested.
NOT_LOGGED, NOT_SUCCEEDED, ROW_COUNT_UNKNOWN, ROW_COUNT_DIFFERS = (
    "not_logged", "not_succeeded", "row_count_unknown", "row_count_differs"
)

#: Landed rows of one batch that a task stores, on average at most.
ROWS_PER_TASK = 500_000


def batch_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(batch_id, reason, n)`` for every batch with landed rows, ``n`` of them; the
    reason is NULL for a batch that succeeded and landed as many as it reported."""
    landed = read_table(spark, tables_dir, "landed_orders").groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    log = batch_row_counts(spark, tables_dir).select("batch_id", "status", "result", F.lit(True).alias("logged"))
    status = F.upper(F.btrim("status", F.lit(" \t\r\n\f\v")))
    reason = (
        F.when(F.col("logged").isNull(), NOT_LOGGED)
        .when(~status.eqNullSafe(F.lit("SUCCEEDED")), NOT_SUCCEEDED)
        .when(F.col("result").isNull(), ROW_COUNT_UNKNOWN)
        .when(F.col("result") != OK, ROW_COUNT_DIFFERS)
    )
    return landed.join(log, "batch_id", "left").select("batch_id", reason.alias("reason"), "n")


def _once(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` of the batches in ``counts`` (``batch_id``, ``n``), each ``row_id`` once.

    The rows move a single time, to where their batch is stored. A large batch is
    dealt to several tasks, and the copies of a row go to the same one."""
    share = F.pmod(F.xxhash64("row_id"), F.ceil(F.col("n") / ROWS_PER_TASK)).alias("share")
    dealt = rows.join(F.broadcast(counts), "batch_id").select(*rows.columns, share).repartition("batch_id", "share")
    return dealt.dropDuplicates(["batch_id", "share", "row_id"]).select(*rows.columns)


def publish_checked_batches(
    spark: SparkSession, tables_dir: str, published: str | None = None, held_back: str | None = None
) -> DataFrame:
    """Publish the landed rows of batches that pass their checks in the table
    ``published``, and store all others with a ``reason`` in ``held_back``.

    Both are partitioned by batch, and a batch's partition is replaced as a whole,
    so another run over the same rows changes nothing. A batch whose fate has
    changed since the last run moves from one table to the other. Rows that the
    loader wrote twice are published once. Returns the published rows."""
    use_utc(spark)
    published, held_back = published or new_table("published_orders"), held_back or new_table("held_back_orders")
    landed = read_table(spark, tables_dir, "landed_orders")
    reasons = reliable_checkpoint(batch_reasons(spark, tables_dir))
    passed, failed = reasons.where("reason IS NULL"), reasons.where("reason IS NOT NULL")
    # A batch leaves its old table first: for a while it's in neither, never in both.
    for table, gone in ((published, failed), (held_back, passed)):
        if spark.catalog.tableExists(table):
            stored = partition_values(spark, table, "batch_id")
            moved = stored.join(gone, F.col("value") == F.col("batch_id").cast("string")).select("value")
            drop_partitions(spark, table, "batch_id", [r.value for r in moved.collect()])
    replace_partitions(_once(landed, passed.select("batch_id", "n")), published, "batch_id", gathered=True)
    replace_partitions(landed.join(F.broadcast(failed.select("batch_id", "reason")), "batch_id"), held_back, "batch_id")
    return spark.table(published).select(*landed.columns)


#: The values of an order that consumers follow.
ORDER_VALUES = ["customer_ref", "store_code", "status", "amount", "currency", "order_ts", "payload"]


def publish_daily_order_changes(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Publish for each load day what changed in the current orders since the load
    day before: an INSERT for a new order, a DELETE of the old and an INSERT of the
    new values for a changed one. A day's changes are one partition of ``table``,
    so consumers read new days only, and publishing a day again adds nothing.

    Versions are compared by digests of their values. The values themselves,
    payloads included, are fetched only for the rows that are published."""
    use_utc(spark)
    landed = read_table(spark, tables_dir, "landed_orders")
    version = F.struct("loaded_at", "row_id", columns_digest(landed, ORDER_VALUES).alias("digest"))
    days = landed.groupBy("order_id", utc_date(F.col("loaded_at")).alias("day")).agg(F.max(version).alias("new"))
    # An order has one row for each of its load days here.
    days = days.withColumn("old", F.lag("new").over(Window.partitionBy("order_id").orderBy("day")))
    changed = days.where(F.col("old").isNull() | (F.col("old.digest") != F.col("new.digest")))

    def image(version: str, action: str) -> Column:
        return F.struct(
            F.col(version)["row_id"].alias("row_id"), F.lit(action).alias("action"), F.col("old").isNotNull().alias("is_update")
        )

    images = F.when(F.col("old").isNull(), F.array(image("new", INSERT))).otherwise(F.array(image("old", DELETE), image("new", INSERT)))
    wanted = changed.select("day", F.inline(images))
    found = wanted.join(landed.select("row_id", "order_id", *ORDER_VALUES), "row_id").dropDuplicates(["day", "order_id", "action"])
    columns = ["day", "order_id", *ORDER_VALUES, "action", "is_update"]
    table = table or new_table("order_changes")
    replace_partitions(found.select(*columns), table, "day")
    return spark.table(table).select(*columns)
