"""CSV files of any size as records, read in parallel, line breaks inside cells included.

A file is read in ranges of lines, many tasks at a time.  A line break belongs
to a cell when an odd number of quotes stands before it in the file, which no
range can tell alone.  So each range counts its quotes and the records that
would start in it either way; running totals over the few ranges of a file then
settle how each one begins and which number its first record has.  Only records
with line breaks, and each file's first, are put together in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thematica.session import materialize
from thematica.sources.reports import csv_fields


def _csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines with their place, whether they hold an odd number of quotes, and
    ``open``: whether an odd number stands before them in their range."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    quotes = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    so_far = Window.partitionBy("file", "range").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("odd", (quotes % 2).cast("int"))
    lines = lines.withColumn("open", ((F.sum("odd").over(so_far) - F.col("odd")) % 2).cast("int"))
    # Records started up to this line if the range begins outside a cell, and if it begins inside one.
    return lines.withColumn("outside", F.sum(1 - F.col("open")).over(so_far)).withColumn(
        "inside", F.sum("open").over(so_far))


def csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every record of the CSV files at ``path``, subfolders included: file, record_no (from 1 in each file),
    ``heading`` (whether it is the first of its file), its text as ``line``, and fields.

    Cells may be quoted, with quotes inside doubled, and then hold commas and
    line breaks.  Unquoted cells hold no quotes.  Lines end with a line feed,
    with or without a carriage return before it.  An empty line is a record
    without fields.  A quote that is never closed takes in the rest of its file.

    Select records by ``heading`` and ``line``: a filter on ``fields`` makes
    Spark take the lines apart once more.
    """
    lines = materialize(_csv_lines(spark, path), "csv-lines")
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (lines.groupBy("file", "range")
              .agg(F.sum("odd").alias("odd"), F.max("outside").alias("outside"), F.max("inside").alias("inside"))
              .withColumn("state", (F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2).cast("int"))
              .withColumn("started", F.when(F.col("state") == 0, F.col("outside")).otherwise(F.col("inside")))
              .select("file", "range", "state", F.coalesce(F.sum("started").over(earlier), F.lit(0)).alias("first")))
    # As a table of its own its size is known, so Spark need not shuffle the lines to join a few ranges.
    numbered = lines.join(materialize(ranges, "csv-ranges"), ["file", "range"]).select(
        "file", "row", "line", "range",
        (F.col("first") + F.when(F.col("state") == 0, F.col("outside")).otherwise(F.col("inside"))).alias("record_no"),
        ((F.col("odd") == 0) & (F.col("open") == F.col("state"))).alias("whole"))
    # Headings are kept with the records of several lines, so they are found without reading all lines again.
    alone = F.col("whole") & (F.col("record_no") > 1)
    parts = F.array_sort(F.collect_list(F.struct("range", "row", "line")))
    joined = materialize(numbered.where(~alone).groupBy("file", "record_no")
                         .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line")), "csv-joined")
    records = (numbered.where(alone).select("file", "record_no", F.lit(False).alias("heading"), "line")
               .unionByName(joined.withColumn("heading", F.col("record_no") == 1)))
    line = F.when(F.endswith("line", F.lit("\r")), F.left("line", F.length("line") - 1)).otherwise(F.col("line"))
    return records.withColumn("line", line).withColumn("fields", csv_fields(F.col("line")))


def scan_report_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``scan_reports`` for the converter's own files, whose cells may hold line breaks; line_no counts records."""
    records = csv_records(spark, path)
    return records.select(F.col("file").alias("report_file"), F.col("record_no").alias("line_no"), "fields",
                          F.size("fields").alias("n_fields"))
