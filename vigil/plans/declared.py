"""Jobs on the checks that are declared for ``landing.landed_orders``.

All checks of the table share its scan. A check that names an unknown column
fails on its own.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import ERROR, as_timestamp, passes
from vigil.functions.evidence import evidence_json
from vigil.operators.backfill import backfill_freshness, backfill_uniqueness
from vigil.operators.freshness import FreshnessCase
from vigil.operators.keys import CASE, KeyCase, key_digest, repeated_key_rows
from vigil.plans.definitions import valid_active_definitions
from vigil.plans.streams import landed_stream
from vigil.session import reliable_checkpoint, use_utc, utc, work_dir
from vigil.sources.history import append_results
from vigil.sources.schemas import FRESHNESS, UNIQUENESS
from vigil.sources.tables import read_table
from vigil.streaming.declared import monitor_cases
from vigil.streaming.monitors import StreamRun

CLOCK = utc(2024, 2, 1)
_EVIDENCE = (("result", "string"), ("max_date", "timestamp"), ("duplicate_keys", "long"), ("total_rows", "long"))

#: Midnights of January 2024, each at the end of its day.
MIDNIGHTS = [utc(2024, 1, 2) + timedelta(days=i) for i in range(31)]


def watching_landed_orders(spark: SparkSession, tables_dir: str, *check_types: str) -> list[Row]:
    """Valid, active definitions of the given types that watch landed_orders."""
    watching = (F.col("target_schema") == "landing") & (F.col("target_table") == "landed_orders")
    return valid_active_definitions(spark, tables_dir).where(watching & F.col("check_type").isin(*check_types)).collect()


def _resolves(df: DataFrame, case: KeyCase | FreshnessCase) -> bool:
    try:
        value = key_digest(df, case.keys) if isinstance(case, KeyCase) else as_timestamp(case.column)
        df.select(value, passes(case.where)).schema
        return True
    except AnalysisException:
        return False


def _cases(df: DataFrame, definitions: list[Row]) -> tuple[list, list[tuple[int, str, str]], list[Row]]:
    """Distinct cases of definitions of one type, ``(case, check_id, check_type)``
    for each definition, and the definitions that ``df`` can't serve."""
    numbers, owners, failing = {}, [], []
    for d in definitions:
        if d.check_type == UNIQUENESS:
            case = KeyCase(d.columns_key, d.where_clause)
        else:
            case = FreshnessCase("", d.columns_key, int(d.reference_value), d.where_clause)
        if case not in numbers and not _resolves(df, case):
            failing.append(d)
            continue
        owners.append((numbers.setdefault(case, len(numbers)), d.check_id, d.check_type))
    return list(numbers), owners, failing


def _append(verdicts: DataFrame, definitions: list[Row], history_path: str) -> None:
    """Append typed verdicts at ``as_of`` to the results history."""
    spark = verdicts.sparkSession
    names = spark.createDataFrame([(d.check_id, d.check_name) for d in definitions], "check_id string, check_name string")
    rows = verdicts.join(F.broadcast(names), "check_id").withColumn("executed_at", F.col("as_of"))
    # NULL evidence has no member in the JSON object.
    rows = rows.withColumn("details", evidence_json(F.struct("max_date", "duplicate_keys", "total_rows")))
    append_results(rows, history_path)


def violating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(check_id, row_id, n)``: the landed rows that break each declared
    uniqueness check, with the number of rows that have the same key."""
    use_utc(spark)
    landed = read_table(spark, tables_dir, "landed_orders")
    cases, owners, _ = _cases(landed, watching_landed_orders(spark, tables_dir, UNIQUENESS))
    owning = spark.createDataFrame(owners, f"{CASE} int, check_id string, check_type string")
    if not cases:
        return owning.select("check_id", F.lit(None).cast("long").alias("row_id"), F.lit(None).cast("long").alias("n"))
    return repeated_key_rows(landed, cases, "row_id").join(F.broadcast(owning), CASE).select("check_id", "row_id", "n")


def backfilled_history(
    spark: SparkSession, tables_dir: str, instants: list[datetime] = MIDNIGHTS, history_path: str | None = None
) -> DataFrame:
    """The verdicts that every declared freshness and uniqueness check would have
    had at each of the ascending ``instants``, seeing only the rows loaded by
    then. They are appended to one results history and returned as
    ``(check_id, as_of, check_type, result, max_date, duplicate_keys,
    total_rows)``."""
    use_utc(spark)
    landed = read_table(spark, tables_dir, "landed_orders")
    definitions = watching_landed_orders(spark, tables_dir, FRESHNESS, UNIQUENESS)
    no_date, no_count = F.lit(None).cast("timestamp"), F.lit(None).cast("long")
    parts, failing = [], []
    for check_type, backfill in ((FRESHNESS, backfill_freshness), (UNIQUENESS, backfill_uniqueness)):
        cases, owners, bad = _cases(landed, [d for d in definitions if d.check_type == check_type])
        failing += [(d.check_id, i, d.check_type) for d in bad for i in instants]
        if cases:
            owning = spark.createDataFrame(owners, f"{CASE} int, check_id string, check_type string")
            parts.append(backfill(landed, cases, "loaded_at", instants).join(F.broadcast(owning), CASE))
    errors = spark.createDataFrame(failing, "check_id string, as_of timestamp, check_type string")
    verdicts = errors.select(
        "check_id", "as_of", "check_type", F.lit(ERROR).alias("result"), no_date.alias("max_date"),
        no_count.alias("duplicate_keys"), no_count.alias("total_rows"),
    )
    for part in parts:
        verdicts = verdicts.unionByName(part.drop(CASE), allowMissingColumns=True)
    verdicts = reliable_checkpoint(verdicts)  # both appended and returned

    _append(verdicts, definitions, history_path or work_dir(spark, "backfill_check_history"))
    return verdicts


def monitored_checks(
    spark: SparkSession, tables_dir: str, as_of: datetime | None = CLOCK, out_dir: str | None = None,
    rounds: int | None = 1, pause_seconds: float = 60, max_files: int | None = None,
) -> DataFrame:
    """Keep the verdicts of all declared freshness and uniqueness checks current
    while landed rows stream in: ``(check_id, check_type, result, max_date,
    duplicate_keys, total_rows)`` after the last of ``rounds`` rounds.

    Every round appends its verdicts to the history below ``out_dir``, where the
    stream's progress lies too. Without ``as_of``, rounds are judged by the time
    they run at."""
    stream = landed_stream(spark, tables_dir, max_files)
    definitions = watching_landed_orders(spark, tables_dir, FRESHNESS, UNIQUENESS)
    # The order of the cases identifies them in the stored counts.
    cases, owners, failing = _cases(stream, sorted(definitions, key=lambda d: d.check_id))
    root = out_dir or work_dir(spark, "monitor_declared_checks")
    owning = spark.createDataFrame(owners, f"{CASE} int, check_id string, check_type string")
    columns = ["check_id", "check_type", "result", "max_date", "duplicate_keys", "total_rows"]
    errors = spark.createDataFrame([(d.check_id, d.check_type, ERROR) for d in failing], "check_id string, check_type string, result string")

    def named(verdicts: DataFrame) -> DataFrame:
        return verdicts.join(F.broadcast(owning), CASE).drop(CASE).unionByName(errors, allowMissingColumns=True).select(*columns)

    def publish(verdicts: DataFrame, clock: datetime) -> None:
        _append(named(verdicts).withColumn("as_of", F.lit(clock)), definitions, f"{root}/history")

    if not cases:
        return named(owning.select(CASE, *[F.lit(None).cast(t).alias(c) for c, t in _EVIDENCE]))
    run = StreamRun(f"{root}/checkpoint", f"{root}/output")
    return named(monitor_cases(stream, cases, run, publish, as_of, rounds, pause_seconds))
