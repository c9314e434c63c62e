"""Analytics over the results history (one verdict per check run).

Histories contain verbatim repeated appends; most reports count those once.
A *run* is one (check_id, executed_at); when distinct rows share it, the run's
result is the worst of them in the order ERROR, NULL, KO, OK. Per-check
orderings use :func:`vigil.functions.windows.segmented` so that one check
with a large share of all runs does not land in a single task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import ERROR, KO, OK, minutes_between, severity, utc_date
from vigil.functions.evidence import as_instant, as_long, current_names, details_map, field
from vigil.functions.windows import CARRIED, SEGMENT, segmented
from vigil.sources.schemas import CONSISTENCY, FRESHNESS, RESULT_COLUMNS

# Runs of one check are ordered in segments of about this many runs, so a
# check with a large share of all runs is spread over several tasks.
RUNS_PER_SEGMENT = 100_000


def distinct_runs(history: DataFrame) -> DataFrame:
    """History rows with verbatim repeats counted once."""
    return history.select(*RESULT_COLUMNS).distinct()


def in_current_form(history: DataFrame, definitions: DataFrame) -> DataFrame:
    """Verdict rows as runs write them today, verbatim repeats counted once.

    Evidence gets the current member names. Older runs stored ``TASK_<check_id>``
    as the name of a check; it becomes the name in ``definitions`` where all rows of
    that id agree on one. Definitions without a name say nothing about it.
    """
    names = definitions.where("check_name IS NOT NULL").groupBy(F.col("check_id").alias("id")).agg(
        F.min("check_name").alias("name"), F.max("check_name").alias("last_name")
    )
    names = names.where("name = last_name").select(F.concat(F.lit("TASK_"), "id").alias("task"), "id", "name")
    runs = distinct_runs(history)
    of_task = (runs["check_name"] == names["task"]) & (runs["check_id"] == names["id"])
    return runs.join(names, of_task, "left").select(
        "check_id", F.coalesce("name", "check_name").alias("check_name"), "check_type", "result",
        current_names(F.col("details")).alias("details"), "executed_at",
    )


def normalize_details(history: DataFrame) -> DataFrame:
    """Typed evidence of every stored verdict, repeats kept.

    ``(check_id, check_type, result, executed_at, max_date, sla_minutes,
    total_rows, duplicate_keys, key_columns, error)``; absent keys, JSON nulls
    and details that are not a JSON object give NULL.
    """
    m = F.col("__evidence")
    # A step of its own, so that each text is parsed once for all columns.
    parsed = history.withColumn("__evidence", details_map(F.col("details")))
    return parsed.select(
        "check_id",
        "check_type",
        "result",
        "executed_at",
        as_instant(field(m, "max_date")).alias("max_date"),
        as_long(field(m, "sla_minutes")).alias("sla_minutes"),
        as_long(field(m, "total_rows")).alias("total_rows"),
        as_long(field(m, "duplicate_keys")).alias("duplicate_keys"),
        field(m, "key_columns").alias("key_columns"),
        field(m, "error").alias("error"),
    )


def consistency_metrics(history: DataFrame) -> DataFrame:
    """One row per (check_id, executed_at, metric) of stored consistency
    evidence: every top-level key whose value is an object."""
    rows = distinct_runs(history).where(F.col("check_type") == CONSISTENCY)
    entries = rows.select(
        "check_id", "executed_at", "result", F.explode(details_map(F.col("details"))).alias("metric", "v")
    )
    inner = details_map(F.col("v"))
    objects = entries.where(F.trim(F.col("v")).startswith("{") & inner.isNotNull())
    return objects.select(
        "check_id",
        "executed_at",
        F.lower(F.col("metric")).alias("metric"),
        F.trim(field(inner, "source_value")).try_cast("double").alias("source_value"),
        F.trim(field(inner, "target_value")).try_cast("double").alias("target_value"),
        F.trim(field(inner, "rel_diff")).try_cast("double").alias("rel_diff"),
        "result",
    )


def freshness_lag(history: DataFrame) -> DataFrame:
    """How far the newest data lagged behind each stored freshness run."""
    n = normalize_details(distinct_runs(history)).where(
        (F.col("check_type") == FRESHNESS) & F.col("max_date").isNotNull() & F.col("sla_minutes").isNotNull()
    )
    lag = minutes_between(F.col("executed_at"), F.col("max_date"))
    return n.select(
        "check_id",
        "executed_at",
        lag.alias("lag_minutes"),
        "sla_minutes",
        (lag > F.col("sla_minutes")).alias("breached"),
        "result",
    )


def runs(history: DataFrame) -> DataFrame:
    """``(check_id, executed_at, result)``: one row per run, worst result."""
    worst = F.max(F.struct(severity(F.col("result")).alias("s"), F.col("result").alias("r")))
    return (
        distinct_runs(history)
        .groupBy("check_id", "executed_at")
        .agg(worst.alias("w"))
        .select("check_id", "executed_at", F.col("w.r").alias("result"))
    )


def latest_verdicts(history: DataFrame) -> DataFrame:
    """The most recent verdict of every check (worst at equal times)."""
    latest = F.struct(
        F.col("executed_at").alias("t"),
        severity(F.col("result")).alias("s"),
        F.col("result").alias("r"),
        F.col("check_type").alias("ct"),
    )
    agg = distinct_runs(history).groupBy("check_id").agg(
        F.max(latest).alias("w"), F.count(F.lit(1)).alias("n_runs")
    )
    return agg.select(
        "check_id",
        F.col("w.ct").alias("check_type"),
        F.col("w.t").alias("last_executed_at"),
        F.col("w.r").alias("last_result"),
        "n_runs",
    )


def daily_counts(history: DataFrame) -> DataFrame:
    """Verdicts per check and UTC day by outcome."""
    r = F.col("result")
    agg = distinct_runs(history).groupBy("check_id", utc_date(F.col("executed_at")).alias("run_date")).agg(
        F.count_if(r == OK).alias("n_ok"),
        F.count_if(r == KO).alias("n_ko"),
        F.count_if(r == ERROR).alias("n_error"),
        F.count_if(r.isNull() | ~r.isin(OK, KO, ERROR)).alias("n_unknown"),
    )
    return agg.withColumn("n_runs", F.col("n_ok") + F.col("n_ko") + F.col("n_error") + F.col("n_unknown"))


def failure_streaks(history: DataFrame) -> DataFrame:
    """Per check, how many of its latest runs in a row have not passed.

    Pure aggregation: the streak is every run after the check's last OK run,
    so no per-check ordering (and no hot partition) is needed.
    """
    r = runs(history)
    last_ok = r.groupBy("check_id").agg(F.max(F.when(F.col("result") == OK, F.col("executed_at"))).alias("ok_at"))
    after = r.join(last_ok, "check_id").where(F.col("ok_at").isNull() | (F.col("executed_at") > F.col("ok_at")))
    streak = after.groupBy("check_id").agg(
        F.count(F.lit(1)).alias("streak"),
        F.min("executed_at").alias("streak_since"),
        F.collect_set("result").alias("__found"),
        F.bool_or(F.col("result").isNull()).alias("__has_null"),
    )
    ordered = F.sort_array(F.col("__found"))
    results = F.when(F.col("__has_null"), F.concat(F.array(F.lit(None).cast("string")), ordered)).otherwise(ordered)
    checks = r.select("check_id").distinct()
    out = checks.join(streak, "check_id", "left")
    return out.select(
        "check_id",
        F.coalesce(F.col("streak"), F.lit(0)).cast("long").alias("streak"),
        "streak_since",
        F.coalesce(results, F.array().cast("array<string>")).alias("streak_results"),
    )


def transitions(history: DataFrame) -> DataFrame:
    """Every run whose verdict differs (NULL-safely) from the previous run of
    the same check; the first run of a check is never a transition."""
    seg = segmented(runs(history), ["check_id"], "executed_at", 1, RUNS_PER_SEGMENT)
    w = Window.partitionBy("check_id", SEGMENT).orderBy("executed_at")
    with_prev = seg.select(
        "check_id",
        "executed_at",
        "result",
        CARRIED,
        F.lag("executed_at").over(w).alias("previous_executed_at"),
        F.lag("result").over(w).alias("previous_result"),
    ).where(~F.col(CARRIED))
    changed = F.col("previous_executed_at").isNotNull() & ~F.col("result").eqNullSafe(F.col("previous_result"))
    return with_prev.where(changed).select(
        "check_id", "executed_at", "previous_executed_at", "previous_result", "result"
    )


def health_summary(history: DataFrame) -> DataFrame:
    """Per check: run volume, outcome counts, pass rate, flapping (number of
    transitions), last pass and first/last run."""
    r = runs(history)
    res = F.col("result")
    agg = r.groupBy("check_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(res == OK).alias("n_ok"),
        F.count_if(res == KO).alias("n_ko"),
        F.count_if(res == ERROR).alias("n_error"),
        F.max(F.when(res == OK, F.col("executed_at"))).alias("last_ok_at"),
        F.min("executed_at").alias("first_run_at"),
        F.max("executed_at").alias("last_run_at"),
    )
    flips = transitions(history).groupBy("check_id").agg(F.count(F.lit(1)).alias("n_transitions"))
    out = agg.join(flips, "check_id", "left")
    return out.select(
        "check_id",
        "n_runs",
        "n_ok",
        "n_ko",
        "n_error",
        (F.col("n_ok") / F.col("n_runs")).alias("ok_rate"),
        F.coalesce(F.col("n_transitions"), F.lit(0)).cast("long").alias("n_transitions"),
        "last_ok_at",
        "first_run_at",
        "last_run_at",
    )


def row_count_anomalies(
    history: DataFrame, window_runs: int = 20, min_runs: int = 5, z_limit: float = 3.0
) -> DataFrame:
    """Runs whose checked row count departs sharply from the check's recent
    runs: ``|z| > z_limit`` against the mean and population standard
    deviation of the up to ``window_runs`` preceding runs (at least
    ``min_runs`` of them)."""
    n = normalize_details(distinct_runs(history)).where(F.col("total_rows").isNotNull())
    base = n.select("check_id", "executed_at", "total_rows").distinct()
    seg = segmented(base, ["check_id"], "executed_at", window_runs, RUNS_PER_SEGMENT)
    w = Window.partitionBy("check_id", SEGMENT).orderBy("executed_at").rowsBetween(-window_runs, -1)
    x = F.col("total_rows").cast("double")
    stats = seg.select(
        "check_id",
        "executed_at",
        "total_rows",
        CARRIED,
        F.count(x).over(w).alias("__n"),
        F.avg(x).over(w).alias("baseline_mean"),
        F.stddev_pop(x).over(w).alias("baseline_sd"),
    ).where(~F.col(CARRIED) & (F.col("__n") >= min_runs) & (F.col("baseline_sd") > 0))
    z = (F.col("total_rows") - F.col("baseline_mean")) / F.col("baseline_sd")
    return stats.select("check_id", "executed_at", "total_rows", "baseline_mean", "baseline_sd", z.alias("z")).where(
        F.abs(F.col("z")) > z_limit
    )


def orphans(history: DataFrame, current_definitions: DataFrame) -> DataFrame:
    """Checks with stored verdicts but no current definition row."""
    ids = current_definitions.select("check_id").where(F.col("check_id").isNotNull()).distinct()
    per_check = history.groupBy("check_id").agg(
        F.count(F.lit(1)).alias("n_runs"), F.max("executed_at").alias("last_executed_at")
    )
    return per_check.join(ids, "check_id", "left_anti")


def _last_run_before(history: DataFrame, as_of: datetime, since: datetime | None = None) -> DataFrame:
    before = F.col("executed_at") < F.lit(as_of)
    aggs = [F.max(F.when(before, F.col("executed_at"))).alias("last_executed_at")]
    if since is not None:
        aggs.append(F.count_if(before & (F.col("executed_at") >= F.lit(since))).alias("__recent"))
    return history.groupBy("check_id").agg(*aggs)


def silent_checks(candidates: DataFrame, history: DataFrame, as_of: datetime, quiet: timedelta = timedelta(days=1)) -> DataFrame:
    """Candidate checks with no verdict in ``[as_of - quiet, as_of)``."""
    last = _last_run_before(history, as_of, as_of - quiet)
    j = candidates.select("check_id", "check_name", "check_type").join(last, "check_id", "left")
    return j.where(F.coalesce(F.col("__recent"), F.lit(0)) == 0).select(
        "check_id", "check_name", "check_type", "last_executed_at"
    )


# Schedules of the form '<n> MINUTE', '<n> HOUR' or '<n> DAY'.
SCHEDULE_PATTERN = r"(?i)^\s*([0-9]+)\s+(MINUTE|HOUR|DAY)\s*$"


def schedule_minutes(schedule):
    """Interval of a '<n> MINUTE|HOUR|DAY' schedule in minutes; NULL for any
    other form (cron schedules included) or a non-positive n."""
    n = F.regexp_extract(schedule, SCHEDULE_PATTERN, 1).try_cast("long")
    unit = F.upper(F.regexp_extract(schedule, SCHEDULE_PATTERN, 2))
    per = F.when(unit == "MINUTE", 1).when(unit == "HOUR", 60).when(unit == "DAY", 1440)
    return F.when(schedule.rlike(SCHEDULE_PATTERN) & (n > 0), n * per)


def overdue_checks(candidates: DataFrame, history: DataFrame, as_of: datetime, factor: int = 2) -> DataFrame:
    """Candidates whose latest verdict before ``as_of`` is missing or older
    than ``factor`` times their schedule interval."""
    c = candidates.select("check_id", "schedule", schedule_minutes(F.col("schedule")).alias("interval_minutes"))
    c = c.where(F.col("interval_minutes").isNotNull())
    last = _last_run_before(history, as_of)
    j = c.join(last, "check_id", "left")
    limit = F.timestamp_micros(
        F.unix_micros(F.lit(as_of)) - F.col("interval_minutes") * F.lit(factor * 60_000_000)
    )
    return j.where(F.col("last_executed_at").isNull() | (F.col("last_executed_at") < limit)).select(
        "check_id", "schedule", "interval_minutes", "last_executed_at"
    )
