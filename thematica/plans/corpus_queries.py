"""Queries joining extractions with the filing corpus and the security master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.operators import enrichment as en
from thematica.operators import textgroups as tg
from thematica.operators.phrases import new_themes
from thematica.sources import tables


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct organization-to-ticker pairs of the corpus (a null ticker is a value)."""
    return tables.fund_corpus(spark, data_dir, ["organization_name", "ticker"]).distinct()


def ambiguous_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization names with two or more distinct tickers, which ticker mapping rejects."""
    corpus = tables.fund_corpus(spark, data_dir, ["organization_name", "ticker"])
    per_org = corpus.groupBy("organization_name").agg(
        F.array_sort(F.collect_set("ticker")).alias("tickers"),
        F.count(F.lit(1)).alias("n_documents"))
    return (per_org.withColumn("n_tickers", F.size("tickers"))
            .where(F.col("n_tickers") >= 2)
            .select("organization_name", "tickers", "n_tickers", "n_documents"))


def enriched_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All extraction columns plus the corpus ticker and the event's section name."""
    ext = tables.extractions(spark, data_dir)
    corpus = tables.fund_corpus(spark, data_dir, ["organization_name", "ticker"])
    mapped = en.map_tickers(ext, corpus)
    return mapped.withColumn("section_name",
                             en.section_name(F.col("annotated_sentence"), F.col("event_type")))


def enrich_tickers_and_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extraction row with its ticker from the corpus and its section name."""
    return enriched_extractions(spark, data_dir).select(
        "report_file", "record_no", "main_company", "event_type", "ticker", "section_name")


def prepend_fund_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund filing texts prefixed with the security master's short name and description."""
    return en.prepend_fund_metadata(tables.fund_corpus(spark, data_dir),
                                    tables.security_master(spark, data_dir))


def unmatched_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction companies that equal no corpus organization name, with row counts."""
    ext = tables.extractions(spark, data_dir, ["main_company"]).where(F.col("main_company").isNotNull())
    counts = ext.groupBy("main_company").agg(F.count(F.lit(1)).alias("n_rows"))
    orgs = tables.fund_corpus(spark, data_dir, ["organization_name"]).withColumnRenamed(
        "organization_name", "main_company")
    return counts.join(orgs, "main_company", "left_anti")


def funds_missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund symbols of the corpus without a security master entry."""
    corpus = tables.fund_corpus(spark, data_dir, ["organization_name"])
    symbols = corpus.select(en.fund_symbol(F.col("organization_name")).alias("symbol")).where(
        F.col("symbol").isNotNull())
    counts = symbols.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_documents"))
    master = tables.security_master(spark, data_dir).select(F.col("ticker").alias("symbol"))
    return counts.join(master, "symbol", "left_anti")


def fund_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security-master fund: filings collected, extractions and filing dates produced."""
    master = tables.security_master(spark, data_dir).select(
        "ticker", en.fund_org_name(F.col("ticker")).alias("org"))
    docs = (tables.fund_corpus(spark, data_dir, ["organization_name"])
            .groupBy(F.col("organization_name").alias("org"))
            .agg(F.count(F.lit(1)).alias("n_documents")))
    ext = (tables.extractions(spark, data_dir, ["main_company", "article_date"])
           .groupBy(F.col("main_company").alias("org"))
           .agg(F.count(F.lit(1)).alias("n_extractions"),
                F.count_distinct("article_date").alias("n_dates")))
    out = master.join(docs, "org", "left").join(ext, "org", "left")
    return out.select("ticker", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                  for c in ["n_documents", "n_extractions", "n_dates"]])


def section_name_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction rows and companies per event type and filing section."""
    ext = tables.extractions(spark, data_dir, ["main_company", "event_type", "annotated_sentence"])
    with_section = ext.select("main_company", "event_type",
                              en.section_name(F.col("annotated_sentence"), F.col("event_type"))
                              .alias("section_name"))
    return with_section.groupBy("event_type", "section_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("main_company").alias("n_companies"))


def shared_text_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations filing identical texts, grouped transitively into families."""
    return tg.text_components(tables.fund_corpus(spark, data_dir, ["organization_name", "article_text"]))


def near_duplicate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of filings whose 5-word shingle sets overlap with Jaccard >= 0.8."""
    return tg.near_duplicates(tables.fund_corpus(spark, data_dir, ["url", "article_text"]))


def filing_text_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filing's text added to and removed from the organization's previous one."""
    return tg.text_changes(tables.fund_corpus(spark, data_dir))


def discover_new_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring subjects of filing texts that no theme catalog names, as candidates for new themes."""
    return new_themes(tables.fund_corpus(spark, data_dir), tables.theme_catalog(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what some of these queries return;
# the test suite compares the Spark results with them.
DISTINCT_TICKERS_SQL = """
SELECT DISTINCT organization_name, ticker FROM fund_corpus
"""

AMBIGUOUS_ORGANIZATIONS_SQL = """
SELECT organization_name,
       list_sort(list_distinct(list(ticker) FILTER (WHERE ticker IS NOT NULL))) AS tickers,
       count(DISTINCT ticker)::INTEGER AS n_tickers,
       count(*) AS n_documents
FROM fund_corpus
GROUP BY organization_name
HAVING count(DISTINCT ticker) >= 2
"""

UNMATCHED_COMPANIES_SQL = """
SELECT main_company, count(*) AS n_rows
FROM extractions
WHERE main_company IS NOT NULL
  AND main_company NOT IN (SELECT organization_name FROM fund_corpus)
GROUP BY main_company
"""

FUNDS_MISSING_METADATA_SQL = """
SELECT substr(organization_name, 9) AS symbol, count(*) AS n_documents
FROM fund_corpus
WHERE starts_with(organization_name, '[TICKER]')
  AND substr(organization_name, 9) NOT IN (SELECT ticker FROM security_master)
GROUP BY 1
"""

FUND_COVERAGE_SQL = """
SELECT m.ticker,
       (SELECT count(*) FROM fund_corpus c WHERE c.organization_name = '[TICKER]' || m.ticker) AS n_documents,
       (SELECT count(*) FROM extractions e WHERE e.main_company = '[TICKER]' || m.ticker) AS n_extractions,
       (SELECT count(DISTINCT e.article_date) FROM extractions e
         WHERE e.main_company = '[TICKER]' || m.ticker) AS n_dates
FROM security_master m
"""
