"""Jobs on the results history (``check_runs``): the verdicts of past runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import runs as R
from vigil.operators.versions import definition_versions
from vigil.plans.definitions import current_definitions, read_definitions, read_feed, valid_active_definitions
from vigil.session import use_utc, utc, work_dir
from vigil.sources.history import EXECUTED_DATE, append_results, dated, read_results
from vigil.sources.partitions import drop_partitions, new_table, partition_values, replace_partitions
from vigil.sources.schemas import RESULT_COLUMNS, RESULT_SCHEMA
from vigil.sources.tables import table_path

CLOCK = utc(2024, 2, 1)


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(RESULT_SCHEMA).parquet(table_path(tables_dir, "check_runs"))


def normalized_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.normalize_details(read_history(spark, tables_dir))


def consistency_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.consistency_metrics(read_history(spark, tables_dir))


def freshness_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.freshness_lag(read_history(spark, tables_dir))


def latest_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_verdicts(read_history(spark, tables_dir))


def daily_verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_counts(read_history(spark, tables_dir))


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.failure_streaks(read_history(spark, tables_dir))


def verdict_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.transitions(read_history(spark, tables_dir))


def check_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.health_summary(read_history(spark, tables_dir))


def row_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.row_count_anomalies(read_history(spark, tables_dir))


def orphan_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored verdicts of checks that no longer exist after the change feed."""
    return R.orphans(read_history(spark, tables_dir), current_definitions(spark, tables_dir))


def silent_checks(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK) -> DataFrame:
    """Active valid checks without a verdict in the last day before the clock."""
    return R.silent_checks(valid_active_definitions(spark, tables_dir), read_history(spark, tables_dir), as_of)


def overdue_checks(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK) -> DataFrame:
    """Active valid checks whose latest verdict is older than twice their schedule."""
    return R.overdue_checks(valid_active_definitions(spark, tables_dir), read_history(spark, tables_dir), as_of)


def append_twice(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the stored verdicts twice to a new history and read it back:
    appends never deduplicate or rewrite stored rows."""
    path = out_dir or work_dir(spark, "append_results")
    batch = read_history(spark, tables_dir)
    append_results(batch, path)
    append_results(batch, path)
    return read_results(spark, path)


def deduplicated_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history as a table and rewrite its dates without the appends
    that were repeated verbatim; returns the rows that stay."""
    table = new_table("history")
    replace_partitions(dated(read_history(spark, tables_dir)), table, EXECUTED_DATE)
    replace_partitions(dated(R.distinct_runs(spark.table(table))), table, EXECUTED_DATE)
    return spark.table(table).select(*RESULT_COLUMNS)


def migrated_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Bring the verdicts of single checks and of whole suite runs into one table in
    today's form, partitioned by date: plain Parquet that any tool can read. Another
    run with the same ``table`` replaces the dates and so adds no rows."""
    table = table or new_table("results")
    suites = spark.read.schema(RESULT_SCHEMA).parquet(table_path(tables_dir, "suite_results"))
    stored = read_history(spark, tables_dir).unionByName(suites)
    replace_partitions(dated(R.in_current_form(stored, read_definitions(spark, tables_dir))), table, EXECUTED_DATE)
    return spark.table(table)


def retained_history(
    spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK, keep: timedelta = timedelta(days=14)
) -> DataFrame:
    """Store the history as a table and drop the dates that lie wholly before the
    last ``keep``; returns the rows since then."""
    table, cutoff = new_table("history"), as_of - keep
    replace_partitions(dated(read_history(spark, tables_dir)), table, EXECUTED_DATE)
    old = partition_values(spark, table, EXECUTED_DATE).where(F.col("value").cast("date") < F.lit(cutoff.date()))
    drop_partitions(spark, table, EXECUTED_DATE, [r.value for r in old.collect()])
    return spark.table(table).where(F.col("executed_at") >= F.lit(cutoff))


def verdict_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version of its definition that each stored verdict was made with."""
    return definition_versions(read_history(spark, tables_dir), read_definitions(spark, tables_dir), read_feed(spark, tables_dir))


_SEVERITY = {"OK": 0, "KO": 1, None: 2, "ERROR": 3}


def suite_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks that passed in the suite run before the latest and no longer do:
    ``(check_id, result, executed_at, previous_executed_at)``. Of several rows
    of a check in one run, the worst counts."""
    use_utc(spark)
    results = spark.read.schema(RESULT_SCHEMA).parquet(table_path(tables_dir, "suite_results"))
    # Runs are the distinct times; the two latest are all that is compared.
    times = results.select("executed_at").distinct().orderBy(F.desc("executed_at")).limit(2)
    runs = times.agg(F.max("executed_at").alias("latest"), F.min("executed_at").alias("previous"))
    severity = F.when(F.col("result").isNull(), _SEVERITY[None])
    for name in ("OK", "KO", "ERROR"):
        severity = severity.when(F.col("result") == name, _SEVERITY[name])
    compared = results.join(F.broadcast(runs.where("previous < latest")), F.col("executed_at").isin(F.col("latest"), F.col("previous")))
    worst = compared.groupBy("check_id", "latest", "previous").agg(
        F.max(F.when(F.col("executed_at") == F.col("latest"), severity)).alias("now"),
        F.max(F.when(F.col("executed_at") == F.col("previous"), severity)).alias("before"),
    )
    failed = F.when(F.col("now") == _SEVERITY["KO"], "KO").when(F.col("now") == _SEVERITY["ERROR"], "ERROR")
    return worst.where((F.col("before") == _SEVERITY["OK"]) & failed.isNotNull()).select(
        "check_id", failed.alias("result"), F.col("latest").alias("executed_at"), F.col("previous").alias("previous_executed_at")
    )
