"""Queries over extraction markup: parsed elements, topic hits, quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.functions.dates import calendar_day
from thematica.functions.text import is_blank
from thematica.operators import markup_rows as mr
from thematica.operators.markup_rows import ROW_KEY, STATUS_MALFORMED, STATUS_OK
from thematica.sources import tables


def topic_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics each extraction row carries: topic attributes on the event
    elements whose text equals the row's extraction, counted per scope."""
    return mr.topic_hits(tables.extractions(spark, data_dir))


def annotation_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event element of each well-formed annotated sentence, nested ones too."""
    return mr.annotation_elements(tables.extractions(spark, data_dir))


def quarantine_bad_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction rows whose annotated sentence is null or not well-formed XML."""
    return mr.quarantine_bad_markup(tables.extractions(spark, data_dir))


def unmatched_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed rows where no event element's text equals the extraction."""
    return mr.unmatched_extractions(tables.extractions(spark, data_dir))


def validation_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted codes) and ``valid`` to markup-status rows."""
    codes = [
        ("bad_date", F.col("article_date").isNull() | calendar_day(F.col("article_date")).isNull()),
        ("bad_markup", F.col("status") != STATUS_OK),
        ("missing_company", is_blank(F.col("main_company"))),
        ("missing_extraction", is_blank(F.col("extraction"))),
        ("unmatched_extraction", (F.col("status") == STATUS_OK) & (F.col("n_matching") == 0)),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in codes]),
                       lambda c: c.isNotNull())
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def validate_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each distinct extraction row against what scoring needs."""
    status = mr.markup_status(tables.extractions(spark, data_dir), ["main_company", "article_date"])
    checked = validation_reasons(status)
    return checked.select(*ROW_KEY, "valid", "reasons").distinct()


def report_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered result file: repeats, missing keys, bad markup, unmatched rows."""
    ext = tables.extractions(spark, data_dir)
    totals = ext.groupBy("report_file").agg(F.count(F.lit(1)).alias("n_rows"))
    status = mr.markup_status(ext, ["main_company", "article_date"])
    per_record = status.select(
        *ROW_KEY,
        F.col("main_company").isNull().cast("long").alias("null_company"),
        F.col("article_date").isNull().cast("long").alias("null_date"),
        (F.col("status") != STATUS_OK).cast("long").alias("malformed"),
        ((F.col("status") == STATUS_OK) & F.col("extraction").isNotNull()
         & (F.col("n_matching") == 0)).cast("long").alias("unmatched"),
    ).distinct()
    quality = per_record.groupBy("report_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("null_company").alias("n_null_company"),
        F.sum("null_date").alias("n_null_date"),
        F.sum("malformed").alias("n_malformed"),
        F.sum("unmatched").alias("n_unmatched"))
    return totals.join(quality, "report_file").select(
        "report_file", "n_rows", "n_records", "n_null_company", "n_null_date",
        "n_malformed", "n_unmatched")


def markup_attribute_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes used on event elements over all delivered rows."""
    ext = tables.extractions(spark, data_dir).select(*ROW_KEY, "annotated_sentence")
    rows = mr.with_markup(ext.withColumn("row_id", F.monotonically_increasing_id()))
    rows = rows.where(F.col("markup.status") == STATUS_OK)
    el = rows.select("row_id", F.posexplode("markup.elements").alias("pos", "e"))
    attrs = el.select("row_id", "pos", F.explode("e.attrs").alias("a")).select(
        "row_id", "pos", F.col("a.name").alias("attribute"), F.col("a.value").alias("value"))
    per_value = attrs.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    top = per_value.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min_by("value", F.struct((-F.col("n")).alias("n"), F.col("value"))).alias("top_value"))
    counts = attrs.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.count_distinct("row_id").alias("n_rows"))
    return counts.join(top, "attribute").select(
        "attribute", "n_elements", "n_rows", "n_values", "top_value")


def negated_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and topic: delivered rows hitting the topic (sentence or
    paragraph scope) and how many of them carry a negated event."""
    ext = tables.extractions(spark, data_dir)
    rows = mr.parsed_rows(ext, ["main_company"])
    negated = F.coalesce(F.instr(F.lower("annotated_sentence"), "prop_negation_event") > 0, F.lit(False))
    hits = rows.select(
        "main_company", negated.alias("negated"),
        F.explode(mr.topic_summary_array(F.col("hits"))).alias("t"))
    hits = hits.where(F.col("t.in_signed_scope") & F.col("main_company").isNotNull())
    return hits.groupBy("main_company", F.col("t.topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("n_hit_rows"),
        F.count_if(F.col("negated")).alias("n_negated_rows"))


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two topics are carried by the same distinct extraction row."""
    rows = mr.parsed_rows(tables.extractions(spark, data_dir), [])
    topics = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["topic"])))
    pairs = F.flatten(F.transform(topics, lambda a: F.transform(
        F.filter(topics, lambda b: b > a), lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b")))))
    exploded = rows.select(*ROW_KEY, F.explode(pairs).alias("p")).select(
        *ROW_KEY, "p.topic_a", "p.topic_b").distinct()
    return exploded.groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("n_rows"))


__all__ = [
    "topic_hits", "annotation_elements", "quarantine_bad_markup", "unmatched_extractions",
    "validate_extractions", "report_file_quality", "markup_attribute_inventory",
    "negated_mentions", "theme_cooccurrence", "STATUS_MALFORMED",
]
