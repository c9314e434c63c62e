"""Catalog tables whose partitions are replaced or dropped as a whole.

The tables are plain Parquet tables that any tool can read. A job that runs again
replaces the partitions it has rows for, and therefore adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def new_table(job: str) -> str:
    """A table name that no other run of ``job`` has."""
    return f"{job}_{uuid.uuid4().hex}"


def replace_partitions(rows: DataFrame, table: str, by: str, gathered: bool = False) -> None:
    """Store ``rows`` in ``table``, partitioned by the column ``by``. Partitions
    that ``rows`` has a value for hold nothing else afterwards; others stay. A
    missing table is created. ``rows`` may be read from the table itself. They are
    not moved again if each partition's are ``gathered`` in few tasks."""
    spark = rows.sparkSession
    if not gathered:
        # Each partition's rows come together, and large ones are split again.
        rows = rows.hint("rebalance", by)
    if not spark.catalog.tableExists(table):
        rows.write.partitionBy(by).saveAsTable(table)
        return
    before = spark.conf.get(_OVERWRITE_MODE)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        rows.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(_OVERWRITE_MODE, before)


def partition_values(spark: SparkSession, table: str, by: str) -> DataFrame:
    """The values of ``by`` that ``table`` has partitions for: one column of text,
    ``value``, NULL for the partition without one."""
    listed = spark.sql(f"SHOW PARTITIONS {table}")
    value = F.regexp_replace("partition", f"^{by}=", "")
    return listed.select(F.when(value != "__HIVE_DEFAULT_PARTITION__", value).alias("value"))


def drop_partitions(spark: SparkSession, table: str, by: str, values: Iterable[str]) -> None:
    """Drop the partitions of these values from the catalog, which removes the
    files of tables that it manages. Values without a partition are passed over."""
    specs = ", ".join(f"PARTITION ({by} = '{value}')" for value in values)
    if specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
