"""Session conventions shared by every job.

All clocks, dates and timestamps are UTC. Jobs that persist state (histories,
snapshots, streaming checkpoints) put it under a shared folder: the one the
cluster names in ``spark.checkpoint.dir``, unless the caller passes a path.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

UTC = timezone.utc


def use_utc(spark: SparkSession) -> None:
    """Evaluate dates and timestamps in UTC, whatever the session default."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """A timezone-aware UTC instant, usable as a Spark literal."""
    return datetime(year, month, day, hour, minute, second, tzinfo=UTC)


def now_utc() -> datetime:
    return datetime.now(tz=UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for persisted state (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "or pass an explicit path to the job"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A new, unique folder for one run of ``job`` under ``base`` or the shared root."""
    root = (base or shared_root(spark)).rstrip("/")
    return f"{root}/vigil/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared checkpoint folder: cuts the lineage
    of a DataFrame that several branches of a plan read, so its input is
    computed once and survives the loss of executors."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
