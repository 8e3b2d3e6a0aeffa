"""Session settings the jobs rely on, and where jobs may write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every day and month bucket is a UTC one."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


#: How much a task reads: of files, and of shuffled rows where small partitions are put together.
TASK_INPUT = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def use_small_tasks(spark: SparkSession) -> None:
    """Let tasks read no more than ``TASK_INPUT``, unless the session says otherwise.

    Feeds are text that compresses well, and the newest version of each key is found by sorting what a task read before
    anything is shuffled.  With Spark's own sizes a task would hold some four million events at once.
    """
    for setting, size in TASK_INPUT.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, size)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir() returns a per-application subfolder; its parent is the configured root.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write tables need a shared folder on the cluster"
    )


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{shared_dir(spark)}/driftline/{job_name}/{uuid.uuid4().hex}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for plans that read it several times.

    Later steps start from the written table, so a lost executor costs a re-read and not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
