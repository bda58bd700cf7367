"""Queries over the API extraction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.functions.dates import iso_day_prefix
from thematica.operators.scoring import api_topic_counts
from thematica.sources import tables

LATE_AFTER_DAYS = 30


def api_topic_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic keys each API event carries, with the number of dicts holding each."""
    api = api_topic_counts(tables.api_extractions(spark, data_dir, ["event_id", "properties"]))
    hits = api.select("event_id", F.explode("topic_counts").alias("t")).select(
        "event_id", F.col("t.topic").alias("topic"), F.col("t.n").cast("int").alias("n_occurrences"))
    return hits.distinct()


def clean_api_events(api: DataFrame) -> DataFrame:
    """One row per event with typed day, sorted topic keys and a parse flag."""
    parsed = api_topic_counts(api)
    topics = F.when(F.col("parsed"), F.array_sort(F.transform("topic_counts", lambda t: t["topic"])))
    return parsed.select(
        "event_id", "company_name", "ticker", "event_date",
        iso_day_prefix(F.col("event_date")).alias("event_day"), "event_name",
        topics.alias("topics"), F.coalesce("parsed", F.lit(False)).alias("parsed"), "received_at",
    ).distinct()


def merge_events(stored: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Stored and newly delivered events, one row per event_id: the last received,
    the new one if both came at the same time.  Events without an id stay if they differ."""
    if stored is None:
        return delivered
    both = stored.withColumn("_load", F.lit(0)).unionByName(delivered.withColumn("_load", F.lit(1)))
    row = F.struct(*delivered.columns)
    anonymous = F.when(F.col("event_id").isNull(), F.to_json(row))
    newest = both.groupBy("event_id", anonymous.alias("_row")).agg(
        F.max_by(row, F.struct("received_at", "_load")).alias("event"))
    return newest.select("event.*")


def ingest_api_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API feed as a clean table: one row per event, typed day, topic keys."""
    return clean_api_events(tables.api_extractions(spark, data_dir))


def lateness_days(day, received_at):
    """Whole days from the day's 00:00 UTC to the arrival time, rounded down."""
    seconds = F.unix_seconds(received_at) - F.unix_date(day).cast("long") * 86400
    return F.floor(seconds / 86400).cast("long")


def api_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late API events arrive relative to their event date, per event type."""
    api = tables.api_extractions(spark, data_dir, ["event_id", "event_name", "event_date", "received_at"])
    api = api.distinct().withColumn("day", iso_day_prefix(F.col("event_date")))
    api = api.where(F.col("day").isNotNull()).withColumn(
        "lateness", lateness_days(F.col("day"), F.col("received_at")))
    return api.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("lateness") > LATE_AFTER_DAYS).alias("n_late"),
        F.max("lateness").alias("max_lateness_days"),
        F.max("received_at").alias("last_received_at"))
