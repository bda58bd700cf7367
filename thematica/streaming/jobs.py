"""Structured Streaming jobs that keep result tables current as files arrive.

Each job reads Parquet files landing in a folder, keeps its running state in
the checkpoint folder (so a stopped job resumes exactly where it was, without
losing or double-counting input), and replaces its result table with the
complete aggregate after every micro-batch.  ``read_latest`` reads the table;
it is complete at any time.  Redelivered rows are harmless:
events are de-duplicated by id in state, and the catalog and score
aggregates (min, max) are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from thematica.functions.dates import iso_day_prefix
from thematica.operators import scoring as sc
from thematica.plans.catalog_queries import first_seen_ranked, mentions
from thematica.sources.batchlog import replace_table

LATE_AFTER_DAYS = 30
MICROS_PER_DAY = 86_400 * 1_000_000


def _start(result: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (result.writeStream.outputMode("complete").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def api_topic_counts_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
                            table: str, available_now: bool = True) -> StreamingQuery:
    """Events per event day and topic; each event_id counted once; events with
    no real day, no parseable topics, or more than 30 days late are ignored."""
    events = spark.readStream.schema(schema).parquet(source)
    parsed = sc.api_topic_counts(events.select("event_id", "event_date", "received_at", "properties"))
    day = iso_day_prefix(F.col("event_date"))
    late = (F.unix_micros(F.col("received_at")) - F.unix_date(day).cast("long") * MICROS_PER_DAY
            > LATE_AFTER_DAYS * MICROS_PER_DAY)
    kept = (parsed.withColumn("event_day", day)
            .where(F.col("parsed") & F.col("event_day").isNotNull() & ~late)
            .select("event_id", "event_day", F.transform("topic_counts", lambda t: t["topic"]).alias("topics"))
            .dropDuplicates(["event_id"]))
    counts = (kept.select("event_day", F.explode("topics").alias("topic"))
              .groupBy("event_day", "topic").agg(F.count(F.lit(1)).alias("n_events")))
    return _start(counts, lambda batch, _: replace_table(batch, table), checkpoint, available_now)


def event_catalog_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
                         table: str, available_now: bool = True) -> StreamingQuery:
    """First-seen event-type catalog over annotator output arriving in any order."""
    rows = spark.readStream.schema(schema).parquet(source).select(
        "row_no", "organization_name", "annotated_text")
    first = mentions(rows).groupBy("event_type").agg(F.min(F.struct("row_no", "position")).alias("first"))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(first_seen_ranked(batch), table)

    return _start(first, write, checkpoint, available_now)


def signed_scores_stream(spark: SparkSession, source: str, schema: StructType, catalog: DataFrame,
                         checkpoint: str, table: str, available_now: bool = True) -> StreamingQuery:
    """Signed score per company, date and exported topic over arriving extractions.

    State holds, per group and topic, the largest and smallest row score, and
    one marker row per group so groups without hits still get zero scores.
    """
    ext = spark.readStream.schema(schema).parquet(source)
    ext = ext.where(F.col("main_company").isNotNull() & F.col("article_date").isNotNull())
    profile = sc.PROFILES["signed"]
    rows = sc.extraction_topic_rows(ext, dedupe=False, with_text=False)
    names = sc.exported_topics(catalog, profile.name)
    hits = (rows.where(F.col(profile.count) > 0).join(names, "catalog_topic")
            .select(*sc.BATCH_GROUP, "topic", (F.col(profile.count) * F.col(profile.weight)).alias("row_score")))
    markers = ext.select(*sc.BATCH_GROUP, F.lit(None).cast("string").alias("topic"),
                         F.lit(0.0).alias("row_score"))
    state = hits.unionByName(markers).groupBy(*sc.BATCH_GROUP, "topic").agg(
        F.max("row_score").alias("hi"), F.min("row_score").alias("lo"))

    def write(batch: DataFrame, batch_id: int) -> None:
        groups = batch.where(F.col("topic").isNull()).select(*sc.BATCH_GROUP)
        scored = batch.where(F.col("topic").isNotNull()).select(
            *sc.BATCH_GROUP, "topic", F.col("hi").alias("row_score")).unionByName(
            batch.where(F.col("topic").isNotNull()).select(
                *sc.BATCH_GROUP, "topic", F.col("lo").alias("row_score")))
        out = sc.combine_scores(scored, groups, catalog, profile, sc.BATCH_GROUP)
        replace_table(out.select(*sc.BATCH_GROUP, "topic", "score"), table)

    return _start(state, write, checkpoint, available_now)
