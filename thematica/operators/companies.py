"""One identity per company across filings, annotator output and extractions.

The sources spell a company's name with different case and spacing.  All of
them are keyed by ``company_key``; ``company_table`` is the shared dimension
with the spellings, tickers and row counts behind each key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thematica.functions.dates import calendar_day
from thematica.functions.text import unicode_trim
from thematica.operators.enrichment import fund_symbol
from thematica.operators.markup_rows import ROW_KEY


def company_key(name: Column) -> Column:
    """The name in lower case with single spaces and none around it; null if nothing is left."""
    return F.nullif(F.lower(unicode_trim(F.regexp_replace(name, r"(?U)\s+", " "))), F.lit(""))


def _named(rows: DataFrame, name: str, ticker: Column, filings: bool = False, extractions: bool = False) -> DataFrame:
    """Rows per spelling and ticker; the counts tell which kind of row they are."""
    count = F.count(F.lit(1))
    return (rows.groupBy(F.col(name).alias("name"), ticker.alias("ticker"))
            .agg((count * int(filings)).alias("n_filings"), (count * int(extractions)).alias("n_extractions")))


def company_table(corpus: DataFrame, annotator: DataFrame, extractions: DataFrame, master: DataFrame) -> DataFrame:
    """One row per company: key, spellings, tickers, fund name and volume.

    Each source is reduced to one row per spelling before they meet, so a fund
    that holds much of the rows costs no more than any other.  ``ticker`` is
    null unless there is exactly one.
    """
    filings = corpus.select("url", "organization_name", "ticker").distinct()
    rows = extractions.select(*ROW_KEY, "main_company").distinct()
    names = reduce(DataFrame.unionByName, [
        _named(filings, "organization_name", F.col("ticker"), filings=True),
        _named(annotator, "organization_name", F.col("ticker")),
        _named(rows, "main_company", F.lit(None).cast("string"), extractions=True)])
    own = F.nullif(unicode_trim(fund_symbol(F.col("name"))), F.lit(""))
    companies = (names.withColumn("company_key", company_key(F.col("name"))).where(F.col("company_key").isNotNull())
                 .groupBy("company_key")
                 .agg(F.array_sort(F.collect_set("name")).alias("names"),
                      F.array_sort(F.array_union(F.collect_set("ticker"), F.collect_set(own))).alias("tickers"),
                      F.sum("n_filings").alias("n_filings"), F.sum("n_extractions").alias("n_extractions")))
    companies = companies.withColumn("ticker", F.when(F.size("tickers") == 1, F.col("tickers")[0]))
    return (companies.join(master.select("ticker", "short_name"), "ticker", "left")
            .select("company_key", "names", "tickers", "ticker", "short_name", "n_filings", "n_extractions"))


STAGES = ("corpus", "annotator", "report", "result")


def filing_trace(corpus: DataFrame, annotator: DataFrame, reports: DataFrame, extractions: DataFrame) -> DataFrame:
    """Rows of each processing stage per company and filing day, and the stages that have none.

    All stages go through one aggregation as rows tagged with their stage,
    instead of being joined one after another.
    """
    def tagged(rows: DataFrame, name: str, stage: str) -> DataFrame:
        return rows.select(company_key(F.col(name)).alias("company_key"),
                           calendar_day(F.col("article_date")).alias("day"), F.lit(stage).alias("stage"))

    rows = reduce(DataFrame.unionByName, [
        tagged(corpus.select("url", "organization_name", "article_date").distinct(), "organization_name", "corpus"),
        tagged(annotator, "organization_name", "annotator"), tagged(reports, "main_company", "report"),
        tagged(extractions.select(*ROW_KEY, "main_company", "article_date").distinct(), "main_company", "result")])
    counts = (rows.where(F.col("company_key").isNotNull() & F.col("day").isNotNull()).groupBy("company_key", "day")
              .agg(*[F.count_if(F.col("stage") == s).alias(f"n_{s}") for s in STAGES]))
    missing = F.array_compact(F.array(*[F.when(F.col(f"n_{s}") == 0, F.lit(s)) for s in STAGES]))
    return counts.withColumn("missing", missing)
