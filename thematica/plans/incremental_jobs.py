"""Incremental maintenance: stored score tables that grow by batches of whole report files.

Each ``apply_*`` call takes one batch (rows of whole report files), skips
files already applied, and appends the aggregate of the rest, so a batch writes
in proportion to its own size.  Sums and extremes of batches merge when the
scores are read; ``compact_*`` merges them in storage from time to time.
Re-applying a batch, or restarting after a stop at any point, changes nothing
and loses nothing (see ``BatchLog``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.operators import reports as rp
from thematica.operators import scoring as sc
from thematica.sources.batchlog import BatchLog
from thematica.sources.reports import scan_reports

KEY = ["main_company", "article_date", "topic"]


def _batch_profile(batch: DataFrame, catalog: DataFrame, profile_name: str) -> DataFrame:
    """Dense per-group aggregate of one profile over the batch's distinct rows."""
    profile = sc.PROFILES[profile_name]
    scored = sc.row_scores(sc.extraction_topic_rows(batch, with_text=False), catalog, profile)
    groups = sc.batch_groups(batch)
    if profile.combine != "signed":
        return sc.combine_scores(scored, groups, catalog, profile, sc.BATCH_GROUP)
    zero = F.struct(F.lit(0.0).alias("hi"), F.lit(0.0).alias("lo"))
    grouped = sc.group_scores(scored, groups, sc.BATCH_GROUP, sc.extremes())
    dense = grouped.withColumn("topics", sc.topic_names(catalog, profile.name)).select(
        *sc.BATCH_GROUP, F.inline(F.transform("topics", lambda t: F.struct(
            t.alias("topic"), sc.score_of(F.col("scores"), t, zero).alias("extremes")))))
    return dense.select(*KEY, "extremes.hi", "extremes.lo")


def _append(spark: SparkSession, batch: DataFrame, store: str, summarize: Callable[[DataFrame], DataFrame]) -> bool:
    """Store the summary of the report files that are new; False if none is."""
    log = BatchLog(spark, store)
    fresh = log.unapplied(batch)
    files = fresh.select("report_file").distinct()
    if files.isEmpty():
        return False
    log.commit(log.write(summarize(fresh), files))
    return True


def _stored(spark: SparkSession, store: str) -> DataFrame:
    data = BatchLog(spark, store).all()
    if data is None:
        raise ValueError(f"nothing loaded into {store}")
    return data


def apply_signed_batch(spark: SparkSession, batch: DataFrame, catalog: DataFrame, store: str) -> bool:
    """Append a batch's largest and smallest row scores per company, date and topic."""
    return _append(spark, batch, store, lambda fresh: _batch_profile(fresh, catalog, "signed"))


def _signed_extremes(data: DataFrame) -> DataFrame:
    return data.groupBy(*KEY).agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))


def signed_scores(spark: SparkSession, store: str) -> DataFrame:
    """The signed scores of all batches: the extreme with the larger magnitude, ties positive."""
    score = F.when(F.abs("lo") > F.col("hi"), F.col("lo")).otherwise(F.col("hi"))
    return _signed_extremes(_stored(spark, store)).select(*KEY, score.alias("score"))


def compact_signed_scores(spark: SparkSession, store: str) -> None:
    BatchLog(spark, store).compact(_signed_extremes)


def apply_event_batch(spark: SparkSession, batch: DataFrame, catalog: DataFrame, store: str) -> bool:
    """Append a batch's event-profile sums."""
    return _append(spark, batch, store, lambda fresh: _batch_profile(fresh, catalog, "event").select(*KEY, "raw_score"))


def _event_sums(data: DataFrame) -> DataFrame:
    return data.groupBy(*KEY).agg(F.sum("raw_score").alias("raw_score"))


def event_scores(spark: SparkSession, store: str) -> DataFrame:
    """Event-profile sums of all batches with min-max scores over all groups."""
    return sc.minmax_by_topic(_event_sums(_stored(spark, store))).select(*KEY, "raw_score", "score")


def compact_event_scores(spark: SparkSession, store: str) -> None:
    BatchLog(spark, store).compact(_event_sums)


def load_report_batch(spark: SparkSession, lines: DataFrame, table: str) -> bool:
    """Flatten the not-yet-loaded report files of a batch and append them."""
    return _append(spark, lines, table, lambda fresh: rp.flatten_records(scan_reports(fresh)))


def loaded_reports(spark: SparkSession, table: str) -> DataFrame:
    """The flattened table: every committed batch, nothing else."""
    return _stored(spark, table)
