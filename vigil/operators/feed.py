"""The change feed on the definitions: validation, compaction and audit.

Feed rows carry the definition columns plus ``seq`` (commit order),
``action`` (INSERT or DELETE), ``is_update`` and ``changed_at``. An update is
a DELETE of the old image and an INSERT of the new one sharing one ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.changes import valid_changes
from vigil.sources.schemas import DELETE, INSERT

# Largest number of copies of one row re-created by a single task.
COPY_CHUNK = 100_000

# Quarantine reasons, in the order they are tested.
MISSING_KEY = "missing_key"
BAD_ACTION = "bad_action"
REPLAY = "replay"
BROKEN_UPDATE = "broken_update"


def usable_changes(feed: DataFrame) -> DataFrame:
    """Rows with a check id and an exact INSERT or DELETE action."""
    return valid_changes(feed, ["check_id"])


def quarantine(feed: DataFrame) -> DataFrame:
    """Every feed row with ``reason``: NULL when clean, else the first of
    missing_key, bad_action, replay (a verbatim copy of another row; all
    copies but one are tagged) and broken_update (an update whose commit lacks
    its DELETE or its INSERT).

    Copies are counted with a grouped aggregate over whole rows (NULL equal
    to NULL), which collapses a heavily replayed row map-side instead of
    ordering it in one task, and then re-expanded in two steps (chunks of at
    most ``COPY_CHUNK`` copies, spread round-robin, then the copies of each
    chunk), so no task emits more than one chunk of one row's copies.
    """
    cols = feed.columns
    copies = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    n_chunks = F.ceil(F.col("__copies") / F.lit(COPY_CHUNK)).cast("int")
    chunks = copies.select(*cols, "__copies", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("__chunk"))
    chunks = chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism)
    in_chunk = F.least(F.lit(COPY_CHUNK), F.col("__copies") - F.col("__chunk") * F.lit(COPY_CHUNK)).cast("int")
    expanded = chunks.select(
        *cols, F.posexplode(F.array_repeat(F.col("__chunk"), in_chunk)).alias("__pos", "__c")
    ).withColumn("__i", F.col("__c") * F.lit(COPY_CHUNK) + F.col("__pos"))
    commits = feed.where(F.col("check_id").isNotNull()).groupBy("seq", "check_id").agg(
        F.bool_or(F.col("action") == DELETE).alias("__has_delete"),
        F.bool_or(F.col("action") == INSERT).alias("__has_insert"),
    )
    j = expanded.join(commits, [expanded["seq"].eqNullSafe(commits["seq"]), expanded["check_id"] == commits["check_id"]], "left")
    j = j.select(expanded["*"], "__has_delete", "__has_insert")
    reason = (
        F.when(F.col("check_id").isNull(), F.lit(MISSING_KEY))
        .when(~F.coalesce(F.col("action").isin(INSERT, DELETE), F.lit(False)), F.lit(BAD_ACTION))
        .when(F.col("__i") > 0, F.lit(REPLAY))
        .when(
            F.coalesce(F.col("is_update"), F.lit(False))
            & ~(F.coalesce(F.col("__has_delete"), F.lit(False)) & F.coalesce(F.col("__has_insert"), F.lit(False))),
            F.lit(BROKEN_UPDATE),
        )
    )
    return j.select(*cols, reason.alias("reason"))


def net_changes(feed: DataFrame) -> DataFrame:
    """The single net effect of the feed per check id.

    ``(check_id, net_action, seq, changed_at, n_commits, upserted_name)``:
    the highest ``seq`` wins, an INSERT at that ``seq`` beats a DELETE, and
    ``upserted_name`` is the winning INSERT's name. Aggregated per
    (check_id, seq) first, then per check id.
    """
    rows = usable_changes(feed)
    per_commit = rows.groupBy("check_id", "seq").agg(
        F.max(
            F.struct(
                (F.col("action") == INSERT).alias("ins"),
                F.col("changed_at").alias("at"),
                F.col("check_name").alias("name"),
            )
        ).alias("w")
    )
    per_id = per_commit.groupBy("check_id").agg(
        F.max(F.struct(F.col("seq").alias("seq"), F.col("w").alias("w"))).alias("top"),
        F.count(F.lit(1)).alias("n_commits"),
    )
    ins = F.col("top.w.ins")
    return per_id.select(
        "check_id",
        F.when(ins, F.lit(INSERT)).otherwise(F.lit(DELETE)).alias("net_action"),
        F.col("top.seq").alias("seq"),
        F.col("top.w.at").alias("changed_at"),
        "n_commits",
        F.when(ins, F.col("top.w.name")).alias("upserted_name"),
    )


def change_audit(feed: DataFrame, current_definitions: DataFrame) -> DataFrame:
    """Per check id: commits, updates and plain deletes in the feed, first and
    last change time, and whether the id exists in ``current_definitions``."""
    rows = usable_changes(feed)
    per_commit = rows.groupBy("check_id", "seq").agg(
        F.bool_or(F.coalesce(F.col("is_update"), F.lit(False))).alias("upd"),
        F.bool_or((F.col("action") == DELETE) & ~F.coalesce(F.col("is_update"), F.lit(True))).alias("del"),
        F.min("changed_at").alias("first"),
        F.max("changed_at").alias("last"),
    )
    per_id = per_commit.groupBy("check_id").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.count_if(F.col("upd")).alias("n_updates"),
        F.count_if(F.col("del")).alias("n_deletes"),
        F.min("first").alias("first_changed_at"),
        F.max("last").alias("last_changed_at"),
    )
    present = current_definitions.select("check_id").where(F.col("check_id").isNotNull()).distinct()
    present = present.withColumn("exists_now", F.lit(True))
    out = per_id.join(present, "check_id", "left")
    return out.withColumn("exists_now", F.coalesce(F.col("exists_now"), F.lit(False)))
