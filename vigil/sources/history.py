"""The results history: one row per verdict, in plain Parquet by execution date.

Any tool can read it as it lies. Runs only ever add files to it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import utc_date
from vigil.sources.schemas import RESULT_FIELDS, RESULT_SCHEMA

EXECUTED_DATE = "executed_date"
HISTORY_SCHEMA = T.StructType([*RESULT_SCHEMA.fields, T.StructField(EXECUTED_DATE, T.DateType())])


def dated(results: DataFrame) -> DataFrame:
    """Verdict rows with the UTC date of ``executed_at``, by which they are stored."""
    columns = [F.col(name).cast(kind).alias(name) for name, kind in RESULT_FIELDS]
    return results.select(*columns).withColumn(EXECUTED_DATE, utc_date(F.col("executed_at")))


def append_results(results: DataFrame, path: str) -> None:
    """Add verdict rows to the history at ``path``; rows that it already holds are
    added again. The rebalance hint gives each date few files, and splits a date
    with very many rows over several tasks.

    Runs may append at the same time: each keeps its unfinished files in a place
    of its own, which the first one to end must not clear."""
    rows = dated(results).hint("rebalance", EXECUTED_DATE).write.mode("append").partitionBy(EXECUTED_DATE)
    rows = rows.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    rows.option("mapreduce.fileoutputcommitter.cleanup.skipped", "true").parquet(path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Every stored verdict with its ``executed_date``."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)
