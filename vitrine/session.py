"""Session-level helpers: where written tables and scratch data go."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor shares: ``spark.checkpoint.dir``, or the checkpoint folder
    set with ``spark.sparkContext.setCheckpointDir(path)``.

    There is no silent fallback, since a folder on one machine's disk would lose data on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "No shared folder for written tables: start Spark with spark.checkpoint.dir set, "
            "or call spark.sparkContext.setCheckpointDir(path) with a folder all executors reach."
        )
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the shared folder for tables a job writes for itself."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps do not run it again,
    and a lost executor costs only its own tasks."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
