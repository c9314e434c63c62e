"""Reading named tables and exposing them to SQL under ``schema.table`` names.

Stored check definitions name their targets as ``schema.table`` and their
metric queries use qualified names. In production those tables live in the
session catalog already; :func:`register_tables` maps folders of Parquet files
to external tables under the given schema names so the same definitions run
unchanged. Registering only writes catalog metadata; no data is copied.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# The loader's landing tables that data-quality checks watch.
LANDING_TABLES = ("landed_orders", "source_orders", "load_batches")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def register_tables(spark: SparkSession, schema: str, paths: Mapping[str, str]) -> None:
    """Expose Parquet locations as external tables ``schema.name``.

    An existing table of the same name is pointed at the new location, so a
    session can switch between data folders.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(schema)}")
    for name, path in paths.items():
        qualified = f"{_quote(schema)}.{_quote(name)}"
        escaped = path.replace("'", "\\'")
        if spark.catalog.tableExists(f"{schema}.{name}"):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{escaped}'")
            spark.sql(f"REFRESH TABLE {qualified}")
        else:
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{escaped}'")


def register_folder(spark: SparkSession, schema: str, base_dir: str, names: Iterable[str]) -> None:
    """Register ``<base_dir>/<name>.parquet`` as ``schema.name`` for each name."""
    register_tables(spark, schema, {n: table_path(base_dir, n) for n in names})
