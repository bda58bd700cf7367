"""Commit log for tables that jobs extend or replace batch by batch.

A job first writes its output, and the list of report files it applied, to
folders of a new batch.  Then one row in the log names that batch, written as
a single file, so a batch becomes visible as a whole or not at all.  Readers
follow the log only: a job stopped before its commit leaves nothing visible
and redoes the batch on restart, and a table being replaced stays readable.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "number long, batch string, covers array<string>"
FILES_SCHEMA = "report_file string, batch string"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, folder: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(os.path.join(self.root, folder))
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], schema)
            raise

    def entries(self) -> DataFrame:
        """number (order of commits), batch and covered batches of every commit."""
        return self._read("log", LOG_SCHEMA)

    def live(self) -> DataFrame:
        """The committed batches that no other one covers."""
        entries = self.entries()
        return entries.join(entries.select(F.explode("covers").alias("batch")), "batch", "left_anti")

    def unapplied(self, rows: DataFrame) -> DataFrame:
        """Rows whose report_file no committed batch has applied."""
        applied = self._read("files", FILES_SCHEMA).join(self.entries(), "batch", "left_semi")
        return rows.join(applied, "report_file", "left_anti")

    def write(self, data: DataFrame, files: DataFrame | None = None) -> str:
        """Write a new batch, not visible yet, and return its name."""
        batch = f"b{uuid.uuid4().hex}"
        data.write.parquet(os.path.join(self.root, "data", f"batch={batch}"))
        if files is not None:
            files.select("report_file").write.parquet(os.path.join(self.root, "files", f"batch={batch}"))
        return batch

    def commit(self, batch: str, covers: list[str] | None = None) -> None:
        """Make a written batch visible, in place of the batches that it ``covers``."""
        last = self.entries().agg(F.max("number")).first()[0]
        row = self.spark.range(0, 1, 1, 1).select(
            F.lit(0 if last is None else last + 1).cast("long").alias("number"), F.lit(batch).alias("batch"),
            F.array(*map(F.lit, covers or [])).cast("array<string>").alias("covers"))
        row.write.mode("append").parquet(os.path.join(self.root, "log"))

    def latest(self) -> DataFrame | None:
        """Data of the newest batch, for tables that each batch replaces."""
        row = self.entries().orderBy(F.col("number").desc()).first()
        return row and self.spark.read.parquet(os.path.join(self.root, "data", f"batch={row['batch']}"))

    def all(self) -> DataFrame | None:
        """Data of all live batches, for tables that each batch extends."""
        entries = self.live()
        if entries.isEmpty():
            return None
        return self.spark.read.parquet(os.path.join(self.root, "data")).join(entries, "batch", "left_semi").drop("batch")

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the live batches by one that holds ``merge`` of their data.

        Batches committed meanwhile stay.  Only one compaction of a table may run at a time.
        """
        covered = [row["batch"] for row in self.live().select("batch").collect()]
        data = self.spark.read.parquet(*[os.path.join(self.root, "data", f"batch={b}") for b in covered])
        self.commit(self.write(merge(data)), covered)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of a table."""
    data = BatchLog(spark, table).latest()
    if data is None:
        raise ValueError(f"nothing committed to {table}")
    return data


def replace_table(data: DataFrame, table: str) -> None:
    """Write ``data`` as the new version of a table; readers see the old one until it is complete."""
    log = BatchLog(data.sparkSession, table)
    log.commit(log.write(data))
