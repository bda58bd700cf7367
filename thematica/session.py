"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting); UTC session time; no web UI or console progress bar.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Setting that names the folder of the running job's intermediate tables.
JOB_FOLDER = "thematica.job.folder"


def build_session(master: str | None = None, app_name: str = "thematica",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for job state and intermediate tables.

    This is the shared folder named by ``spark.checkpoint.dir``, or else the
    checkpoint directory set on the context.  A fresh local folder is made
    only in local mode, where all tasks see it.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="thematica-")
        spark.conf.set("spark.checkpoint.dir", configured)
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside this context at its end.

    For jobs that write their results elsewhere; nothing read from such a
    table can be used afterwards.
    """
    folder = scratch_path(spark, "job")
    spark.conf.set(JOB_FOLDER, folder)
    try:
        yield
    finally:
        spark.conf.unset(JOB_FOLDER)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where one expensive intermediate (parsed markup, flattened reports)
    feeds several branches of a job: every branch then scans the written
    table instead of re-running the parse, and the lineage is cut, so a lost
    executor re-reads the table rather than recomputing it.
    """
    spark = df.sparkSession
    folder = spark.conf.get(JOB_FOLDER, None) or shared_dir(spark)
    path = os.path.join(folder, f"{purpose}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy step (Python helpers) at least one task per core.

    Large inputs already arrive in many more splits than there are cores and
    are left alone; a small input read as a single split is spread
    round-robin so the Python step runs on every core.  Streams are left
    as they arrive (their micro-batches are planned per batch).
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
