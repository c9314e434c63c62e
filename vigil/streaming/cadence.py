"""Re-running consistency checks on their declared cadence as data arrives.

Arriving rows drive a stream; each micro-batch advances the data clock to
the newest arrival time seen. A consistency definition is due when it has
never run, or when its last run is at least one schedule interval older than
the clock ('<n> MINUTE|HOUR|DAY' schedules; others never fall due). Due
definitions are evaluated by the suite runner against the current tables and
their verdicts stored per micro-batch, so a replay adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.runs import schedule_minutes
from vigil.plans.suite import evaluate_definitions
from vigil.sources.schemas import CONSISTENCY, RESULT_SCHEMA
from vigil.sources.stores import BatchSink
from vigil.streaming.monitors import StreamRun, _start, reading_all

_CLOCK = T.StructType([T.StructField("clock", T.TimestampType())])


def rerun_on_cadence(arrivals: DataFrame, clock_col: str, definitions: DataFrame, run: StreamRun) -> DataFrame:
    """Run the loop over all available arrivals; returns every stored verdict
    (result columns plus ``micro_batch``)."""
    spark = arrivals.sparkSession
    clocks = BatchSink(spark, f"{run.output}/clock")
    verdicts = BatchSink(spark, f"{run.output}/verdicts")
    consistency = definitions.where(F.col("check_type") == CONSISTENCY).withColumn(
        "__interval", schedule_minutes(F.col("schedule"))
    )
    newest = arrivals.agg(F.max(clock_col).alias("clock"))

    def each(batch: DataFrame, batch_id: int) -> None:
        if verdicts.is_committed(batch_id):
            return
        clocks.write(batch.select(F.col("clock").cast("timestamp").alias("clock")), batch_id)
        clock = spark.read.schema(_CLOCK).parquet(clocks.path_of(batch_id)).first().clock
        if clock is None:
            verdicts.write(spark.createDataFrame([], RESULT_SCHEMA), batch_id)
            return
        past = verdicts.read(RESULT_SCHEMA).groupBy("check_id").agg(F.max("executed_at").alias("__last"))
        limit = F.timestamp_micros(F.unix_micros(F.lit(clock)) - F.col("__interval") * F.lit(60_000_000))
        due = consistency.join(past, "check_id", "left").where(
            F.col("__interval").isNotNull() & (F.col("__last").isNull() | (F.col("__last") <= limit))
        )
        due = due.drop("__interval", "__last")
        if due.isEmpty():
            verdicts.write(spark.createDataFrame([], RESULT_SCHEMA), batch_id)
            return
        verdicts.write(evaluate_definitions(spark, due, clock), batch_id)

    _start(newest.writeStream.outputMode("complete").foreachBatch(reading_all(each)), run)
    return verdicts.read(RESULT_SCHEMA)
