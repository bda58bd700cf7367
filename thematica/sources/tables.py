"""Readers for the input tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Readers select
only the columns a job needs so the scan reads just those columns.  Result
files and annotator output that arrive as CSV are read by ``csv_table``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.session import materialize
from thematica.sources.csvfiles import csv_records

EXTRACTION_COLUMNS = [
    "report_file", "record_no", "main_company", "article_date", "event_type",
    "event_target", "extraction", "polarity", "slot_theme", "slot_asset",
    "slot_region", "slot_horizon", "other", "sentence", "url", "annotated_sentence",
]
# Annotator output has no header; its fields come in this order.
ANNOTATOR_COLUMNS = ["row_no", "organization_name", "ticker", "article_date", "url", "relevance", "annotated_text"]
NUMBERS = ("record_no", "row_no")
# Headings of exported report tables; slots stand under their plain names.
HEADINGS = {"Main Company": "main_company", "Article Date": "article_date", "Event Type": "event_type",
            "Event Target": "event_target", "Extraction": "extraction", "Polarity": "polarity",
            "Theme": "slot_theme", "Asset": "slot_asset", "Region": "slot_region", "Horizon": "slot_horizon",
            "Other": "other", "Sentence": "sentence", "URL": "url",
            "Sentence(Inc. Annotations)": "annotated_sentence"}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def _by_heading(records: DataFrame) -> DataFrame:
    """Records under their file's heading line, with ``at``: the place of each table column among the fields, -1 without one."""
    names = F.create_map(*[F.lit(x) for pair in HEADINGS.items() for x in pair])
    columns = F.transform("fields", lambda h: F.coalesce(names[h], h))
    headings = records.where("heading").select("file", columns.alias("columns")).select(
        "file", F.struct(*[(F.array_position("columns", F.lit(c)) - 1).cast("int").alias(c) for c in EXTRACTION_COLUMNS]).alias("at"))
    return records.where("not heading").join(materialize(headings, "csv-headings"), "file")


def csv_table(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """The ``extractions`` or ``annotator_results`` table from CSV files.

    Quoted fields may hold commas, line breaks and doubled quotes; all text
    comes back as it stands, and empty fields are null.  Columns of result
    files are found by their heading, be it the column's name or the one that
    exported report tables show, so their order and further columns do not
    matter, and one that is missing is null.  Result files without numbers or
    file names get the record's place in its file and the file's path.
    """
    records = csv_records(spark, path).where("line != ''")
    if name == "extractions":
        columns, records = EXTRACTION_COLUMNS, _by_heading(records)

        def cell(column: str) -> Column:
            return F.get("fields", F.col(f"at.{column}"))

        missing = {"report_file": F.col("file"), "record_no": (F.col("record_no") - 1).cast("string")}
    elif name == "annotator_results":
        columns, missing = ANNOTATOR_COLUMNS, {}

        def cell(column: str) -> Column:
            return F.try_element_at("fields", F.lit(ANNOTATOR_COLUMNS.index(column) + 1))
    else:
        raise ValueError(f"no CSV form of table {name}")

    def value(column: str) -> Column:
        text = F.coalesce(cell(column), missing[column]) if column in missing else F.nullif(cell(column), F.lit(""))
        return text.try_cast("long" if column in NUMBERS else "string").alias(column)

    return records.select(*map(value, columns))


def extractions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "extractions", columns)


def api_extractions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "api_extractions", columns)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def annotator_results(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "annotator_results", columns)


def fund_corpus(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "fund_corpus", columns)


def security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "security_master")


def theme_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "theme_catalog")


def entity_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_vocab")


def event_type_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_type_lines")
