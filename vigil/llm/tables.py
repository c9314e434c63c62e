"""Tables that one run writes between its steps.

They lie under ``spark.checkpoint.dir``, which every executor can read, so a
lost executor costs a re-read and not a recomputation.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from vigil.session import work_dir


def shared_folder(spark: SparkSession) -> None:
    """Make sure that ``spark.checkpoint.dir`` is set. A session in one
    process gets a new temporary folder; a cluster has to name its own."""
    if spark.conf.get("spark.checkpoint.dir", None):
        return
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="vigil-"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as Parquet into a new folder and read back."""
    spark = df.sparkSession
    shared_folder(spark)
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
