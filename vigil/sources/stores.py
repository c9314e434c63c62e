"""Versioned storage for snapshots and stream outputs.

Every write goes to a new folder and becomes visible only once a row is
appended to the store's small commit log (a Parquet dataset). Nothing is
overwritten or deleted: a failed attempt leaves an uncommitted folder that no
reader sees, and a replayed streaming batch finds its commit and does
nothing. All paths live under a base folder that should sit on shared storage
(see :func:`vigil.session.shared_root`).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.session import now_utc

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolve the path now
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


class _CommitLog:
    """A tiny append-only Parquet table of commits; the last version wins."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self):
        log = _read_or_none(self.spark, self.path, _LOG_SCHEMA)
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc(), F.col("committed_at").desc()).limit(1).collect()
        return rows[0] if rows else None

    def commit(self, version: int, data_path: str) -> None:
        row = [(version, data_path, now_utc())]
        self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


class SnapshotStore:
    """Successive full versions of a table (definitions, current-state tables).

    ``write`` stores a new version and keeps every previous one.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._log = _CommitLog(spark, f"{self.base}/_log")

    def latest_path(self) -> str | None:
        row = self._log.latest()
        return row.data_path if row else None

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.latest_path()
        if path is None:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def write(self, df: DataFrame) -> str:
        row = self._log.latest()
        version = (row.version if row else 0) + 1
        path = f"{self.base}/data/v{version}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        self._log.commit(version, path)
        return path


_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


# Partition column of a sink's data: the streaming micro-batch id.
MICRO_BATCH = "micro_batch"


class BatchSink:
    """Exactly-once output of a streaming ``foreachBatch``, keyed by batch id.

    A batch that is already committed is skipped, so a replay after a restart
    adds nothing. Each attempt writes its own folder; only committed attempts
    are visible to :meth:`read`.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._commits_path = f"{self.base}/_commits"

    def _commits(self) -> DataFrame | None:
        return _read_or_none(self.spark, self._commits_path, _COMMIT_SCHEMA)

    def is_committed(self, batch_id: int) -> bool:
        commits = self._commits()
        return commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty()

    def latest_before(self, batch_id: int) -> int | None:
        """The highest committed batch id below ``batch_id``."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()
        return row[0]

    def path_of(self, batch_id: int) -> str | None:
        commits = self._commits()
        if commits is None:
            return None
        rows = commits.where(F.col("batch_id") == batch_id).select("attempt").limit(1).collect()
        return f"{self.base}/data/micro_batch={batch_id}/attempt={rows[0].attempt}" if rows else None

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Store ``df`` as the output of ``batch_id``; False if already stored."""
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.base}/data/micro_batch={batch_id}/attempt={attempt}")
        row = [(batch_id, attempt, now_utc())]
        self.spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._commits_path)
        return True

    def read(self, schema: T.StructType) -> DataFrame:
        """Committed rows of every batch, with a ``micro_batch`` column."""
        full = T.StructType(
            list(schema.fields)
            + [T.StructField(MICRO_BATCH, T.LongType()), T.StructField("attempt", T.StringType())]
        )
        data = _read_or_none(self.spark, f"{self.base}/data", full)
        commits = self._commits()
        if data is None or commits is None:
            return self.spark.createDataFrame([], T.StructType(list(schema.fields) + [full[MICRO_BATCH]]))
        committed = commits.select(F.col("batch_id").alias(MICRO_BATCH), "attempt").distinct()
        return data.join(committed, [MICRO_BATCH, "attempt"], "left_semi").drop("attempt")
