"""Jobs that run the declared check suite over a folder of tables.

The loader's tables are exposed to the checks as ``landing.<name>`` and the
shared tables as ``testdata.<name>``; any other ``schema.table``
named by a definition is missing and gives an ERROR verdict.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.definitions import validate_definitions, load_definitions
from vigil.operators.due import due_checks
from vigil.operators.feed import usable_changes
from vigil.plans.definitions import read_definitions, read_feed, synced, valid_active_definitions
from vigil.plans.suite import evaluate_definitions, run_suite, summarize
from vigil.session import use_utc, utc, work_dir
from vigil.sources.schemas import DEFINITION_SCHEMA, RESULT_SCHEMA
from vigil.sources.stores import SnapshotStore
from vigil.sources.tables import LANDING_TABLES, register_folder, table_path

CLOCK = utc(2024, 2, 1)

# Shared tables that declared checks may watch under the ``testdata`` schema.
SHARED_TABLES = ("events", "orders", "lineitem")


def expose_tables(spark: SparkSession, tables_dir: str) -> None:
    """Register the folder's tables under the schema names definitions use."""
    register_folder(spark, "landing", tables_dir, LANDING_TABLES)
    register_folder(spark, "testdata", tables_dir, SHARED_TABLES)


def run_check_suite(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK, history_path: str | None = None) -> DataFrame:
    """Evaluate every active declared check and append the verdicts to the
    results history; returns the rows of this run."""
    use_utc(spark)
    expose_tables(spark, tables_dir)
    history = history_path or work_dir(spark, "run_check_suite")
    return run_suite(spark, read_definitions(spark, tables_dir), history, as_of)


def run_due_checks(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK, history_path: str | None = None) -> DataFrame:
    """Evaluate the valid, active checks that are due at ``as_of`` by their schedule
    and the stored verdicts, and append theirs to the results history."""
    use_utc(spark)
    expose_tables(spark, tables_dir)
    stored = spark.read.schema(RESULT_SCHEMA).parquet(table_path(tables_dir, "check_runs"))
    due = due_checks(valid_active_definitions(spark, tables_dir), stored, as_of)
    return run_suite(spark, due.drop("reason"), history_path or work_dir(spark, "run_due_checks"), as_of)


def deploy_and_run_checks(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK, out_dir: str | None = None) -> DataFrame:
    """The whole control cycle: apply the change feed to the declared checks,
    store the result as the new definitions snapshot, evaluate every active check
    by exactly this snapshot, and append the verdicts to the results history.

    The snapshots lie in ``definitions`` and the history in ``history`` below
    ``out_dir``. Returns the rows of this run."""
    use_utc(spark)
    expose_tables(spark, tables_dir)
    root = out_dir or work_dir(spark, "deploy_and_run_checks")
    current = synced(read_definitions(spark, tables_dir), read_feed(spark, tables_dir))
    written = SnapshotStore(spark, f"{root}/definitions").write(current)
    pinned = spark.read.schema(DEFINITION_SCHEMA).parquet(written)
    return run_suite(spark, pinned, f"{root}/history", as_of)


def preview_definition_changes(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK) -> DataFrame:
    """``(check_id, old_result, new_result)`` for the checks that the change feed
    would add, drop or give another verdict. A result is NULL where the check is
    undeclared or inactive. Nothing is stored.

    Definitions that the feed leaves as they are have the same verdict before and
    after, so only the others are evaluated, with all that repeat their ids."""
    use_utc(spark)
    expose_tables(spark, tables_dir)
    old = read_definitions(spark, tables_dir)
    feed = usable_changes(read_feed(spark, tables_dir))
    named = feed.select("check_id").distinct()

    def results(definitions: DataFrame, column: str) -> DataFrame:
        verdicts = evaluate_definitions(spark, definitions.join(named, "check_id", "left_semi"), as_of)
        return verdicts.groupBy("check_id").agg(F.max("result").alias(column))

    both = results(old, "old_result").join(results(synced(old, feed), "new_result"), "check_id", "full_outer")
    return both.where(~F.col("old_result").eqNullSafe(F.col("new_result"))).select("check_id", "old_result", "new_result")


def suite_run_summary(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK) -> DataFrame:
    """How many checks of each type passed, failed or errored in one run."""
    return summarize(run_check_suite(spark, tables_dir, as_of))


def functionality_definitions(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK) -> DataFrame:
    """Definitions declared with the FUNCTIONALITY type.

    The type is named beside the supported ones but has no evaluation rule,
    so every active such definition gets an ERROR verdict saying so, exactly
    as the suite reports it. Matching ignores case and padding so that
    misspelled declarations are listed too.
    """
    use_utc(spark)
    defs = validate_definitions(load_definitions(read_definitions(spark, tables_dir), as_of))
    named = defs.where(F.upper(F.trim(F.col("check_type"))) == "FUNCTIONALITY")
    named = named.where(F.coalesce(F.col("is_active"), F.lit(True)))
    return named.select(
        "check_id",
        "check_name",
        "check_type",
        "target_schema",
        "target_table",
        F.lit("ERROR").alias("result"),
        F.to_json(F.struct(F.concat(F.lit("unsupported check type: "), F.col("check_type")).alias("error"))).alias("details"),
        F.lit(as_of).alias("executed_at"),
    )
