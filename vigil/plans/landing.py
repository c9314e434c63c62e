"""Jobs on the loader's landing tables.

``landed_orders`` holds every row the loader wrote (reloads and accidental
double-writes included), ``source_orders`` the source system's current orders
and ``load_batches`` the loader's audit log. The clock of every job is fixed
by a parameter (default: 2024-02-01 00:00 UTC) so that reruns are
reproducible.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import KO, OK, minutes_between, rel_diff, utc_date
from vigil.functions.evidence import is_json_object
from vigil.operators.changes import table_changes
from vigil.operators.consistency import check_consistency, compare_metrics
from vigil.operators.freshness import FreshnessCase, check_freshness, freshness_backfill, freshness_by, freshness_cases
from vigil.operators.incoming import judge_batches
from vigil.operators.keys import profile_columns
from vigil.operators.ranges import RANGE, count_differences, differing_ranges, range_start
from vigil.operators.reconcile import reconcile_keys, reconcile_summary
from vigil.operators.uniqueness import (
    UniquenessCase,
    check_uniqueness,
    cumulative_uniqueness,
    duplicate_keys,
    top_duplicate_keys,
    uniqueness_cases,
)
from vigil.session import reliable_checkpoint, use_utc, utc, work_dir
from vigil.sources.stores import SnapshotStore
from vigil.sources.tables import LANDING_TABLES, read_table

CLOCK = utc(2024, 2, 1)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "landed_orders")


def landed_load_freshness(spark: SparkSession, tables_dir: str, sla_minutes: int = 60, as_of: datetime = CLOCK) -> DataFrame:
    """Is the newest ``loaded_at`` of landed_orders within the SLA of the clock?"""
    return check_freshness(_landed(spark, tables_dir), "loaded_at", sla_minutes, None, as_of)


def landed_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order_id landed on more than one row, with its row count."""
    return duplicate_keys(_landed(spark, tables_dir), "order_id")


def landed_order_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Is order_id unique in landed_orders?"""
    return check_uniqueness(_landed(spark, tables_dir), "order_id")


# Metric queries comparing the source system with the landed data.
SOURCE_ORDER_METRICS = (
    "SELECT count(*) AS n_orders, sum(CAST(amount AS decimal(18,2))) AS amount FROM {source_orders}"
)
LANDED_ORDER_METRICS = (
    "SELECT count(DISTINCT order_id) AS n_orders, sum(CAST(amount AS decimal(18,2))) AS amount FROM {landed_orders}"
)


def _metric_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    source = read_table(spark, tables_dir, "source_orders")
    landed = read_table(spark, tables_dir, "landed_orders")
    return (
        spark.sql(SOURCE_ORDER_METRICS, source_orders=source),
        spark.sql(LANDED_ORDER_METRICS, landed_orders=landed),
    )


def source_landed_metrics(spark: SparkSession, tables_dir: str, scale: int = 6) -> DataFrame:
    """Order count and amount of the source system against the landed data."""
    source, landed = _metric_sides(spark, tables_dir)
    return compare_metrics(source, landed, scale)


def source_landed_consistency(spark: SparkSession, tables_dir: str, threshold: float = 0.05, scale: int = 6) -> DataFrame:
    """KO when the landed order count or amount is off by more than 5%."""
    source, landed = _metric_sides(spark, tables_dir)
    return check_consistency(source, landed, threshold, scale)


def _order_ids(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, tables_dir, "source_orders"), read_table(spark, tables_dir, "landed_orders")


def source_landed_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids present in only one of the source snapshot and landed_orders."""
    source, landed = _order_ids(spark, tables_dir)
    return reconcile_keys(source, landed, ["order_id"])


def source_landed_order_id_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and one-sided counts of the order-id reconciliation."""
    source, landed = _order_ids(spark, tables_dir)
    return reconcile_summary(reconcile_keys(source, landed, ["order_id"]))


def daily_order_id_reconciliation(
    spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 1
) -> DataFrame:
    """Order-id reconciliation once per calendar day of a month.

    The day is the iteration: source orders by ``created_at``, landed rows by
    ``order_ts`` (rows without one belong to no day). All days are reconciled
    in one join keyed by (day, order_id), so each table is scanned once
    instead of once per day; every day of the month appears in the output.
    """
    source, landed = _order_ids(spark, tables_dir)

    def by_day(df: DataFrame, ts: str) -> DataFrame:
        d = utc_date(F.col(ts))
        in_month = (F.year(d) == year) & (F.month(d) == month)
        return df.where(in_month).select(F.dayofmonth(d).alias("day"), "order_id")

    one_sided = reconcile_keys(by_day(source, "created_at"), by_day(landed, "order_ts"), ["order_id"], "day")
    days_in_month = (utc(year + (month == 12), month % 12 + 1, 1) - utc(year, month, 1)).days
    days = spark.range(1, days_in_month + 1).select(F.col("id").cast("int").alias("iteration"))
    return reconcile_summary(one_sided, days)


def batch_log_vs_landed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ids on only one side of the loader audit log and the landed rows."""
    use_utc(spark)
    batches = read_table(spark, tables_dir, "load_batches")
    landed = read_table(spark, tables_dir, "landed_orders")
    return reconcile_keys(batches, landed, ["batch_id"])


def batch_row_counts(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Each load batch's reported row count against the rows it landed.

    Reported is the source of the relative difference, landed the target.
    The landed side is a grouped count (partial aggregation absorbs a batch
    that holds many rows); the audit log is deduplicated by batch id.
    """
    use_utc(spark)
    batches = (
        read_table(spark, tables_dir, "load_batches")
        .groupBy("batch_id")
        .agg(F.first("status").alias("status"), F.first("reported_rows").alias("reported_rows"))
    )
    landed = read_table(spark, tables_dir, "landed_orders").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landed_rows")
    )
    return batch_row_count_verdicts(batches.join(landed, "batch_id", "left"), tolerance)


def batch_row_count_verdicts(joined: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """``(batch_id, status, reported_rows, landed_rows, rel_diff, result)`` from
    per-batch reported and landed counts (a missing landed count is 0)."""
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    reported = F.col("reported_rows").cast("long")
    diff = F.when(reported.isNotNull(), rel_diff(reported, landed))
    return joined.select(
        "batch_id",
        "status",
        reported.alias("reported_rows"),
        landed.alias("landed_rows"),
        diff.alias("rel_diff"),
    ).withColumn(
        "result",
        F.when(F.col("rel_diff") > tolerance, F.lit(KO)).when(F.col("rel_diff").isNotNull(), F.lit(OK)),
    )


def uniqueness_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order_id uniqueness check replayed after each load batch in turn."""
    out = cumulative_uniqueness(_landed(spark, tables_dir), "order_id", "batch_id")
    return out.withColumnRenamed("step", "batch_id")


def hourly_freshness_backfill(spark: SparkSession, tables_dir: str, sla_minutes: int = 60) -> DataFrame:
    """Hourly freshness verdicts landed_orders would have had during January
    2024, seeing at each hour only the rows already loaded by then."""
    return freshness_backfill(
        spark, _landed(spark, tables_dir), "loaded_at", sla_minutes, utc(2024, 1, 1, 1), utc(2024, 2, 1), 60
    )


def _latest_landed(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest landed version of each order: greatest loaded_at, then row_id.

    Pass the ``columns`` a caller needs: fields inside the aggregated struct
    are not pruned by the optimizer, so unneeded wide columns (the raw
    payload) would otherwise travel through the shuffle.
    """
    if columns is not None:
        landed = landed.select(*dict.fromkeys(["order_id", "loaded_at", "row_id", *columns]))
    cols = landed.columns
    ordered = F.struct(F.col("loaded_at").alias("__l"), F.col("row_id").alias("__r"), F.struct(*cols).alias("row"))
    return landed.groupBy("order_id").agg(F.max(ordered).alias("w")).select("w.row.*")


def daily_amount_consistency(spark: SparkSession, tables_dir: str, threshold: float = 0.05, scale: int = 6) -> DataFrame:
    """Order count and amount per UTC day: source (by created_at) against the
    latest landed version of each order (by order_ts)."""
    use_utc(spark)
    dec = f"decimal(38,{scale})"
    source = read_table(spark, tables_dir, "source_orders")
    latest = _latest_landed(read_table(spark, tables_dir, "landed_orders"), ["order_ts", "amount"])

    def per_day(df: DataFrame, ts: str, prefix: str) -> DataFrame:
        return (
            df.where(F.col(ts).isNotNull())
            .groupBy(utc_date(F.col(ts)).alias("day"))
            .agg(
                F.count(F.lit(1)).alias(f"{prefix}_n"),
                F.sum(F.col("amount").cast("decimal(18,2)")).alias(f"{prefix}_a"),
            )
        )

    j = per_day(source, "created_at", "s").join(per_day(latest, "order_ts", "t"), "day", "full_outer")
    rows = F.array(
        F.struct(
            F.lit("n_orders").alias("metric"),
            F.coalesce(F.col("s_n"), F.lit(0)).cast(dec).alias("source_value"),
            F.coalesce(F.col("t_n"), F.lit(0)).cast(dec).alias("target_value"),
        ),
        F.struct(
            F.lit("amount").alias("metric"),
            F.col("s_a").cast(dec).alias("source_value"),
            F.col("t_a").cast(dec).alias("target_value"),
        ),
    )
    pairs = j.select("day", F.inline(rows)).where(
        F.col("source_value").isNotNull() & F.col("target_value").isNotNull()
    )
    return pairs.withColumn("rel_diff", rel_diff(F.col("source_value"), F.col("target_value"))).withColumn(
        "result", F.when(F.col("rel_diff") > threshold, F.lit(KO)).otherwise(F.lit(OK))
    )


def late_arrivals(spark: SparkSession, tables_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Per business day, rows that landed more than a day after their order time."""
    landed = _landed(spark, tables_dir).where(F.col("order_ts").isNotNull())
    delay_us = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("order_ts"))
    agg = landed.groupBy(utc_date(F.col("order_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay_us > F.lit(late_after_hours * 3_600_000_000)).alias("n_late"),
        F.max(minutes_between(F.col("loaded_at"), F.col("order_ts"))).alias("max_delay_minutes"),
    )
    return agg.select(
        "day", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"), "max_delay_minutes"
    )


def hot_customers(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Customers holding more than ``min_share`` of all landed rows (skew).

    The total is a scalar subquery over the same per-customer counts, so the
    plan stays lazy and distributed.
    """
    counts = _landed(spark, tables_dir).groupBy("customer_ref").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.where(F.col("customer_ref").isNotNull() & (F.col("n_rows") > total * F.lit(min_share))).select(
        "customer_ref", "n_rows", (F.col("n_rows") / total).alias("share")
    )


def store_freshness(spark: SparkSession, tables_dir: str, sla_minutes: int = 60, as_of: datetime = CLOCK) -> DataFrame:
    """Load freshness of landed_orders evaluated separately for every store."""
    out = freshness_by(_landed(spark, tables_dir), ["store_code"], "loaded_at", sla_minutes, None, as_of)
    return out.select("store_code", "result", "max_date", "total_rows")


# Candidate keys of landed_orders screened together.
CANDIDATE_KEYS = (
    "row_id",
    "order_id",
    "order_id, batch_id",
    "customer_ref, order_ts",
    "coalesce(customer_ref, '?'), order_id",
)


def landed_candidate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of several candidate keys of landed_orders in one job."""
    cases = [UniquenessCase(k, k) for k in CANDIDATE_KEYS]
    out = uniqueness_cases(spark, _landed(spark, tables_dir), cases)
    return out.select("key_columns", "result", "duplicate_keys", "total_rows")


def duplicate_orders_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids repeated within a single load batch."""
    return duplicate_keys(_landed(spark, tables_dir), "batch_id, order_id")


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows written more than once with all columns equal.

    The loader's row id identifies a written row (equal row ids are equal
    rows), so copies are counted per row id: an 8-byte shuffle key instead of
    whole rows with their large payloads.
    """
    counts = _landed(spark, tables_dir).groupBy("row_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def most_repeated_orders(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most repeated order ids of landed_orders."""
    return top_duplicate_keys(_landed(spark, tables_dir), "order_id", k)


# User filters evaluated together by filtered_load_freshness.
LOAD_FILTERS = (
    ("f1", None),
    ("f2", "store_code = 'ST-0042'"),
    ("f3", "status <> 'CANCELLED'"),
    ("f4", "currency = 'USD'"),
    ("f5", "amount > 500 AND store_code IN ('ST-0001','ST-0002','ST-0003')"),
)


def filtered_load_freshness(spark: SparkSession, tables_dir: str, sla_minutes: int = 60, as_of: datetime = CLOCK) -> DataFrame:
    """Load freshness of landed_orders under several filters in one scan."""
    cases = [FreshnessCase(fid, "loaded_at", sla_minutes, w) for fid, w in LOAD_FILTERS]
    out = freshness_cases(_landed(spark, tables_dir), cases, as_of)
    return out.select(F.col("case_id").alias("filter_id"), "result", "max_date", "total_rows")


def batch_log_audit(spark: SparkSession, tables_dir: str, as_of: datetime = CLOCK) -> DataFrame:
    """Freshness of successfully finished load batches against a daily SLA,
    and uniqueness of batch ids in the audit log."""
    use_utc(spark)
    batches = read_table(spark, tables_dir, "load_batches")
    fresh = check_freshness(batches, "finished_at", 1440, "status = 'SUCCEEDED'", as_of).select(
        F.lit("FRESHNESS").alias("check"),
        "result",
        "max_date",
        F.lit(None).cast("long").alias("duplicate_keys"),
        "total_rows",
    )
    unique = check_uniqueness(batches, "batch_id").select(
        F.lit("UNIQUENESS").alias("check"),
        "result",
        F.lit(None).cast("timestamp").alias("max_date"),
        "duplicate_keys",
        "total_rows",
    )
    return fresh.unionByName(unique)


def merge_latest(previous: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upsert ``rows`` into a current-state table of the latest version of
    each order. The rule is a ``max`` per key, so merging batches in any
    split and order gives the same table, and re-merging changes nothing."""
    both = rows if previous is None else previous.select(*rows.columns).unionByName(rows)
    return _latest_landed(both)


def latest_landed_per_order(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert landed_orders into the current-state table keyed by order_id
    (a new version in the snapshot store at ``state_dir``) and return it."""
    landed = _landed(spark, tables_dir)
    store = SnapshotStore(spark, state_dir or work_dir(spark, "landed_latest_per_order"))
    store.write(merge_latest(store.read(landed.schema), landed))
    return store.read(landed.schema)


def source_to_landed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows that would turn the latest landed state of each order into
    the source system's current snapshot (compared exactly, NULL equal NULL)."""
    use_utc(spark)
    cols = ["order_id", "customer_ref", "store_code", "status", "amount", "currency"]
    before = _latest_landed(read_table(spark, tables_dir, "landed_orders"), cols).select(*cols)
    after = read_table(spark, tables_dir, "source_orders").select(*cols)
    return table_changes(before, after, ["order_id"])


def status_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose latest landed status differs from the source system's, per
    store and day of the order. Padding and case don't matter."""
    use_utc(spark)
    latest = _latest_landed(read_table(spark, tables_dir, "landed_orders"), ["status"])
    source = read_table(spark, tables_dir, "source_orders").select(
        "order_id", "store_code", utc_date(F.col("created_at")).alias("day"), F.col("status").alias("expected")
    )

    def plain(status: str) -> Column:
        return F.upper(F.btrim(F.col(status), F.lit(" \t\r\n\f\v")))

    both = source.join(latest.select("order_id", "status"), "order_id")
    return both.groupBy("store_code", "day").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(~plain("status").eqNullSafe(plain("expected"))).alias("n_drifted"),
    )


def payload_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows of each load batch whose payload isn't a JSON object, which
    points to truncated loads."""
    landed = read_table(spark, tables_dir, "landed_orders").select("batch_id", "payload")
    counts = landed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(~is_json_object(F.col("payload"))).alias("invalid_rows")
    )
    return counts.withColumn("invalid_share", F.col("invalid_rows") / F.col("total_rows"))


def landing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, distinct and repeated values of every column of the landing
    tables, which show what can serve as a key or as a load time."""
    use_utc(spark)
    parts = [
        profile_columns(read_table(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "*")
        for name in LANDING_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


#: What a reload would mend.
RELOADED_COLUMNS = ["customer_ref", "store_code", "amount"]


def ranges_to_reload(spark: SparkSession, tables_dir: str, width: int = 100) -> DataFrame:
    """Ranges of ``width`` order ids in which the source system and the latest
    landed orders differ, with the number of orders that are missing on either
    side or changed. Only these need another load."""
    use_utc(spark)
    source, landed = (read_table(spark, tables_dir, name) for name in ("source_orders", "landed_orders"))
    latest = _latest_landed(landed, RELOADED_COLUMNS)
    ranges = reliable_checkpoint(differing_ranges(source, latest, "order_id", RELOADED_COLUMNS, width))

    def within(df: DataFrame) -> DataFrame:
        return df.join(ranges, range_start("order_id", width) == F.col(RANGE), "left_semi")

    return count_differences(within(source), _latest_landed(within(landed), RELOADED_COLUMNS), "order_id", RELOADED_COLUMNS, width)


def incoming_batches(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Judge every load batch for order ids that it repeats or that a lower batch
    landed. The newest batch comes after the others, as it does in daily use, and
    is compared with their stored ids alone."""
    landed = _landed(spark, tables_dir).select("order_id", "batch_id")
    store = store or work_dir(spark, "landed_keys")
    newest = landed.agg(F.max("batch_id")).first()[0]
    earlier, last = ((landed.where(c)) for c in (F.col("batch_id") < newest, F.col("batch_id") == newest))
    return judge_batches(earlier, "order_id", "batch_id", store).unionByName(judge_batches(last, "order_id", "batch_id", store))
