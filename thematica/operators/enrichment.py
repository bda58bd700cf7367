"""Joins with the filing corpus and the security master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FUND_PREFIX = "[TICKER]"


def fund_symbol(org: Column) -> Column:
    """The ticker inside a fund organization name ``[TICKER]XYZ``, else null."""
    return F.when(org.startswith(FUND_PREFIX), F.substring(org, len(FUND_PREFIX) + 1, 1 << 30))


def fund_org_name(ticker: Column) -> Column:
    return F.concat(F.lit(FUND_PREFIX), ticker)


def unambiguous_tickers(corpus: DataFrame) -> DataFrame:
    """organization_name -> its only distinct non-null ticker (ambiguous names give null)."""
    per_org = (corpus.where(F.col("ticker").isNotNull())
               .groupBy("organization_name")
               .agg(F.count_distinct("ticker").alias("_n"), F.max("ticker").alias("_t")))
    return per_org.select("organization_name", F.when(F.col("_n") == 1, F.col("_t")).alias("ticker"))


def section_name(annotated: Column, event_type: Column) -> Column:
    """Section name of the row's own event, read from the raw markup.

    The pattern is built per row from the event type (runs of spaces become
    one underscore; the name is quoted literally).
    """
    pattern = F.concat(F.lit("EVENT_\\Q"), F.regexp_replace(event_type, " +", "_"),
                       F.lit('\\E[^>]*prop_SectionName="([^"]*)"'))
    return F.try_element_at(F.regexp_extract_all(annotated, pattern, F.lit(1)), F.lit(1))


def map_tickers(extractions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Every extraction row (count kept) with its unambiguous corpus ticker."""
    tickers = unambiguous_tickers(corpus).withColumnRenamed("organization_name", "main_company")
    return extractions.join(tickers, "main_company", "left")


def prepend_fund_metadata(corpus: DataFrame, master: DataFrame) -> DataFrame:
    """Prefix fund filing texts with the fund's short name and description."""
    meta = master.select(F.col("ticker").alias("_symbol"), "short_name", "short_desc",
                         F.lit(True).alias("_listed"))
    joined = corpus.withColumn("_symbol", fund_symbol(F.col("organization_name"))).join(
        meta, "_symbol", "left")
    prefixed = F.concat(F.lit("short_name "), F.coalesce("short_name", F.lit("")), F.lit("\n"),
                        F.lit("short_desc "), F.coalesce("short_desc", F.lit("")), F.lit(" "),
                        F.coalesce("article_text", F.lit("")))
    return joined.select(
        "organization_name", "ticker", "article_date", "url",
        F.when(F.col("_listed"), prefixed).otherwise(F.col("article_text")).alias("article_text"))
