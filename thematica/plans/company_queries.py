"""Queries that follow companies across all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.functions.dates import calendar_day
from thematica.operators import companies as cp
from thematica.operators import scoring as sc
from thematica.operators.reports import flatten_records
from thematica.plans.api_queries import clean_api_events
from thematica.sources import tables
from thematica.sources.reports import scan_reports


def build_company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company of all sources, its spellings united."""
    return cp.company_table(tables.fund_corpus(spark, data_dir), tables.annotator_results(spark, data_dir),
                            tables.extractions(spark, data_dir), tables.security_master(spark, data_dir))


def trace_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's filing days with the rows that every processing stage has of them."""
    return cp.filing_trace(tables.fund_corpus(spark, data_dir), tables.annotator_results(spark, data_dir),
                           flatten_records(scan_reports(tables.report_lines(spark, data_dir))),
                           tables.extractions(spark, data_dir))


def first_filing_days(extractions: DataFrame, catalog: DataFrame, companies: DataFrame) -> DataFrame:
    """Earliest day on which the filings of each ticker show each theme."""
    shown = sc.shown_topics(extractions, catalog, ["main_company", "article_date"])
    days = (shown.groupBy("main_company", "topic").agg(F.min(calendar_day(F.col("article_date"))).alias("day"))
            .where(F.col("day").isNotNull()).withColumn("company_key", cp.company_key(F.col("main_company"))))
    tickers = companies.where(F.col("ticker").isNotNull()).select("company_key", "ticker")
    return days.join(tickers, "company_key").groupBy("ticker", "topic").agg(F.min("day").alias("first_filing_day"))


def early_signals(events: DataFrame, filings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Themes that feed events show for a ticker before ``filings`` do, or without them.

    Both histories are reduced to one row per ticker and theme where possible:
    the filing side is its first day, so events are compared with one value
    and no range join is needed.
    """
    shown = events.where(F.col("ticker").isNotNull() & F.col("event_day").isNotNull()).select(
        "event_id", "ticker", "event_day", F.explode("topics").alias("catalog_topic"))
    shown = (shown.join(sc.exported_topics(catalog, "signed"), "catalog_topic")
             .select("event_id", "ticker", "event_day", "topic").distinct())
    early = shown.join(filings, ["ticker", "topic"], "left").where(
        F.col("first_filing_day").isNull() | (F.col("event_day") < F.col("first_filing_day")))
    first = F.min(F.struct("event_day", "event_id"))
    return early.groupBy("ticker", "topic").agg(
        first["event_day"].alias("first_event_day"), first["event_id"].alias("first_event_id"),
        F.count(F.lit(1)).alias("n_early_events"), F.max("first_filing_day").alias("first_filing_day"))


def early_theme_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes that the API feed reports for a company before any of its filings shows them."""
    catalog = tables.theme_catalog(spark, data_dir)
    filings = first_filing_days(tables.extractions(spark, data_dir), catalog, build_company_master(spark, data_dir))
    return early_signals(clean_api_events(tables.api_extractions(spark, data_dir)), filings, catalog)
