"""Which version of its definition a stored verdict was made with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.feed import usable_changes
from vigil.operators.runs import distinct_runs
from vigil.sources.schemas import INSERT

# The last change up to a run was an INSERT or a DELETE; without a change, the
# definition is among the first ones or unknown.
CHANGED, DROPPED, INITIAL, UNKNOWN = "CHANGED", "DROPPED", "INITIAL", "UNKNOWN"


def definition_versions(history: DataFrame, definitions: DataFrame, feed: DataFrame) -> DataFrame:
    """``(check_id, executed_at, result, state, version_seq)`` for every stored
    verdict, verbatim repeats counted once.

    Of a check's changes up to the run, those with the highest ``seq`` decide,
    whatever their times, and an INSERT among them beats a DELETE. ``version_seq``
    is NULL when no change came before.

    Changes and runs meet hour by hour: the highest change of each hour is handed
    on to the check's later hours, and only within an hour are single changes
    looked at. So a check with most of the runs is spread over as many tasks as
    it has hours.
    """
    none = F.lit(None).cast("struct<seq: bigint, present: boolean>")
    changes = usable_changes(feed).select(
        "check_id", F.col("changed_at").alias("at"),
        F.struct("seq", (F.col("action") == INSERT).alias("present")).alias("change"), F.lit(None).cast("struct<result: string>").alias("run"),
    )
    runs = distinct_runs(history).select("check_id", F.col("executed_at").alias("at"), none.alias("change"), F.struct("result").alias("run"))
    events = changes.distinct().unionByName(runs).withColumn("hour", F.date_trunc("hour", "at"))

    before = Window.partitionBy("check_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("check_id", "hour").agg(F.max("change").alias("change"))
    earlier = hours.select("check_id", "hour", F.max("change").over(before).alias("earlier"))
    # Changes at the very time of a run count.
    up_to_now = Window.partitionBy("check_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    decided = events.join(earlier, ["check_id", "hour"]).withColumn("last", F.greatest(F.max("change").over(up_to_now), "earlier"))

    first = definitions.select("check_id", F.lit(True).alias("declared")).distinct()
    state = (
        F.when(F.col("last.present"), CHANGED)
        .when(F.col("last").isNotNull(), DROPPED)
        .when(F.col("declared"), INITIAL)
        .otherwise(UNKNOWN)
    )
    return decided.where("run IS NOT NULL").join(first, "check_id", "left").select(
        "check_id", F.col("at").alias("executed_at"), "run.result", state.alias("state"), F.col("last.seq").alias("version_seq")
    )
