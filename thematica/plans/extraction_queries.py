"""Cleanup and summary queries over flattened extraction rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.functions.dates import calendar_day
from thematica.functions.text import evidence_snippet, is_blank, unicode_trim
from thematica.operators.markup_rows import ROW_KEY
from thematica.operators.scoring import shown_topics
from thematica.sources import tables
from thematica.sources.tables import EXTRACTION_COLUMNS

NEUTRAL = "NEUTRAL"
# Slot columns and the names their values carry in the Other column.
SLOT_NAMES = {"slot_theme": "Theme", "slot_asset": "Asset", "slot_region": "Region",
              "slot_horizon": "Horizon"}
# Columns that identify one extraction across files and deliveries.
SAME_EXTRACTION = ["main_company", "article_date", "event_type", "extraction", "annotated_sentence"]


def default_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank polarity becomes NEUTRAL; other values are kept verbatim."""
    ext = tables.extractions(spark, data_dir, ROW_KEY + ["polarity"])
    pol = F.when(is_blank(F.col("polarity")), F.lit(NEUTRAL)).otherwise(F.col("polarity"))
    return ext.select(*ROW_KEY, pol.alias("polarity")).distinct()


def other_value(other, name: str):
    """First ``Name:"value"`` of ``other`` whose name is not preceded by a letter."""
    pattern = rf'(?<!\p{{L}}){name}:"([^"]*)"'
    return F.try_element_at(F.regexp_extract_all(other, F.lit(pattern), F.lit(1)), F.lit(1))


def filled_slot(column: str) -> Column:
    """The slot value, or else the one that Other holds under the slot's name."""
    slot = F.col(column)
    return F.when(slot.isNull() | (slot == ""),
                  F.coalesce(other_value(F.col("other"), SLOT_NAMES[column]), slot)).otherwise(slot)


def backfill_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null or empty slot values from Name:"value" pairs in the Other column."""
    ext = tables.extractions(spark, data_dir, ROW_KEY + list(SLOT_NAMES) + ["other"])
    return ext.select(*ROW_KEY, *[filled_slot(c).alias(c) for c in SLOT_NAMES]).distinct()


def themes_by_region_and_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and companies per theme, region and asset class, with subtotals over either and both.

    Rows are counted per company first, so the four groupings work on one row
    per company and slot values.  ``all_regions`` and ``all_assets`` tell a
    pooled column from rows that name no region or asset.
    """
    slots = ["slot_region", "slot_asset"]
    shown = shown_topics(tables.extractions(spark, data_dir), tables.theme_catalog(spark, data_dir),
                         ["main_company", "other", *slots])
    region, asset = (F.nullif(unicode_trim(filled_slot(c)), F.lit("")) for c in slots)
    per_company = (shown.groupBy("topic", region.alias("region"), asset.alias("asset"), "main_company")
                   .agg(F.count(F.lit(1)).alias("n")))
    keys = [F.col(c) for c in ("topic", "region", "asset")]
    topic, region, asset = keys
    counts = per_company.groupingSets([keys, [topic, region], [topic, asset], [topic]], *keys).agg(
        (F.grouping("region") == 1).alias("all_regions"), (F.grouping("asset") == 1).alias("all_assets"),
        F.sum("n").alias("n_rows"), F.count_distinct("main_company").alias("n_companies"))
    return counts.select("topic", "all_regions", "all_assets", "region", "asset", "n_rows", "n_companies")


def dedupe_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per extraction, however often and in whichever files it was delivered.

    Grouping keeps, per group, the row with the smallest (report_file,
    record_no); the aggregate is partial, so a group of many copies costs one
    row per task in the shuffle.
    """
    ext = tables.extractions(spark, data_dir)
    rest = [c for c in EXTRACTION_COLUMNS if c not in SAME_EXTRACTION]
    best = ext.groupBy(*SAME_EXTRACTION).agg(
        F.min_by(F.struct(*rest), F.struct(*ROW_KEY)).alias("r"))
    return best.select(*[F.col(f"r.{c}") if c in rest else F.col(c) for c in EXTRACTION_COLUMNS])


def evidence_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's sentence cut down to the piece holding the extraction."""
    ext = tables.extractions(spark, data_dir, ROW_KEY + ["sentence", "extraction"])
    return ext.select(*ROW_KEY, evidence_snippet(F.col("sentence"), F.col("extraction")).alias("snippet")
                      ).distinct()


def extraction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction counts, polarity and filing-day range per company and event type."""
    ext = tables.extractions(spark, data_dir,
                             ROW_KEY + ["main_company", "event_type", "polarity", "article_date"])
    rows = ext.where(F.col("main_company").isNotNull()).distinct()
    day = calendar_day(F.col("article_date"))
    return rows.groupBy("main_company", "event_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("polarity") == "POSITIVE").alias("n_positive"),
        F.count_if(F.col("polarity") == "NEGATIVE").alias("n_negative"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))


# Reference SQL (DuckDB dialect) stating what some of these queries return;
# the test suite compares the Spark results with them.
DEFAULT_POLARITY_SQL = """
SELECT DISTINCT report_file, record_no,
       CASE WHEN polarity IS NULL OR trim(polarity) = '' THEN 'NEUTRAL' ELSE polarity END AS polarity
FROM extractions
"""

EXTRACTION_VOLUME_SQL = """
WITH rows AS (
  SELECT DISTINCT report_file, record_no, main_company, event_type, polarity, article_date
  FROM extractions WHERE main_company IS NOT NULL
), days AS (
  SELECT *, CASE
      WHEN regexp_full_match(article_date, '\\d{4}-\\d{2}-\\d{2}')
        THEN try_strptime(article_date, '%Y-%m-%d')::DATE
      WHEN regexp_full_match(article_date, '\\d{2}/\\d{2}/\\d{4}')
        THEN try_strptime(article_date, '%m/%d/%Y')::DATE END AS day
  FROM rows
)
SELECT main_company, event_type, count(*) AS n_rows,
       count(*) FILTER (WHERE polarity = 'POSITIVE') AS n_positive,
       count(*) FILTER (WHERE polarity = 'NEGATIVE') AS n_negative,
       min(day) AS first_day, max(day) AS last_day
FROM days GROUP BY main_company, event_type
"""

DEDUPE_EXTRACTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY main_company, article_date, event_type, extraction, annotated_sentence
      ORDER BY report_file, record_no) AS rn
  FROM extractions)
WHERE rn = 1
"""
