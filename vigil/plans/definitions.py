"""Jobs on the check definitions and their change feed.

The definitions table is metadata (one row per declared check); the change
feed records every insert, update and delete on it. Jobs that publish a new
state write it under a fresh folder of the shared root (or ``out_dir``) and
never touch earlier outputs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.changes import apply_changes
from vigil.operators.definitions import is_active, load_definitions, validate_definitions
from vigil.operators.feed import change_audit, net_changes, quarantine, usable_changes
from vigil.session import use_utc, utc, work_dir
from vigil.sources.schemas import CHANGE_SCHEMA, CONSISTENCY, DEFINITION_COLUMNS, DEFINITION_SCHEMA, FRESHNESS, UNIQUENESS
from vigil.sources.stores import SnapshotStore
from vigil.sources.tables import table_path

CLOCK = utc(2024, 2, 1)


def read_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The definitions table read with the fixed 19-column schema."""
    use_utc(spark)
    return spark.read.schema(DEFINITION_SCHEMA).parquet(table_path(tables_dir, "check_definitions"))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The definition change feed read with its declared schema."""
    use_utc(spark)
    return spark.read.schema(CHANGE_SCHEMA).parquet(table_path(tables_dir, "definition_changes"))


def validated_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Definitions conformed to the schema and tagged with a rejection reason."""
    return validate_definitions(load_definitions(read_definitions(spark, tables_dir)))


def register_definitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the declared checks into the fixed schema, tag each row valid or
    rejected, write the valid rows as the definitions snapshot and the
    rejects (with their reason) to a quarantine. Returns every row with its
    reason."""
    tagged = validated_definitions(spark, tables_dir)
    root = out_dir or work_dir(spark, "register_definitions")
    SnapshotStore(spark, f"{root}/definitions").write(tagged.where(F.col("reason").isNull()).drop("reason"))
    SnapshotStore(spark, f"{root}/quarantine").write(tagged.where(F.col("reason").isNotNull()))
    return tagged


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active valid checks of each type per monitored table."""
    runnable = validated_definitions(spark, tables_dir).where(F.col("reason").isNull() & is_active())
    t = F.col("check_type")
    return runnable.groupBy("target_schema", "target_table").agg(
        F.count_if(t == FRESHNESS).alias("n_freshness"),
        F.count_if(t == UNIQUENESS).alias("n_uniqueness"),
        F.count_if(t == CONSISTENCY).alias("n_consistency"),
        F.count(F.lit(1)).alias("n_active"),
    )


def synced(defs: DataFrame, feed: DataFrame) -> DataFrame:
    """The definitions after the whole change feed (see :func:`apply_changes`)."""
    return apply_changes(defs, usable_changes(feed), ["check_id"], "seq").select(*DEFINITION_COLUMNS)


def sync_definitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change feed to the definitions and publish the result as a
    new snapshot, keeping the starting one as the previous version."""
    defs = read_definitions(spark, tables_dir)
    result = synced(defs, read_feed(spark, tables_dir))
    store = SnapshotStore(spark, f"{out_dir or work_dir(spark, 'sync_definitions')}/definitions")
    store.write(defs)
    store.write(result)
    return result


def definitions_as_of(spark: SparkSession, tables_dir: str, instant: datetime = utc(2024, 1, 16)) -> DataFrame:
    """The definitions as they stood at ``instant``: the feed up to then."""
    feed = read_feed(spark, tables_dir).where(F.col("changed_at") <= F.lit(instant))
    return synced(read_definitions(spark, tables_dir), feed)


def current_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synced(read_definitions(spark, tables_dir), read_feed(spark, tables_dir))


def net_definition_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The net effect of the change feed per check id."""
    return net_changes(read_feed(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag malformed change-feed rows with a reason; write the clean feed and
    the quarantined rows. Returns ``(seq, check_id, action, is_update, reason)``."""
    tagged = quarantine(read_feed(spark, tables_dir))
    root = out_dir or work_dir(spark, "change_feed_quarantine")
    SnapshotStore(spark, f"{root}/clean").write(tagged.where(F.col("reason").isNull()).drop("reason"))
    SnapshotStore(spark, f"{root}/quarantine").write(tagged.where(F.col("reason").isNotNull()))
    return tagged.select("seq", "check_id", "action", "is_update", "reason")


def definition_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and when each check's definition changed, and whether it
    still exists after the whole feed."""
    feed = read_feed(spark, tables_dir)
    return change_audit(feed, synced(read_definitions(spark, tables_dir), feed))


def valid_active_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Definitions that pass validation and are not switched off."""
    return validated_definitions(spark, tables_dir).where(F.col("reason").isNull() & is_active())


def load_declared_definitions(declared: DataFrame, as_of: datetime = CLOCK) -> DataFrame:
    """Conform a user-declared definitions table (possibly lacking columns)."""
    return load_definitions(declared, as_of)
