"""What a company says of itself against what its filings show, and when it was known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thematica.functions.dates import calendar_day
from thematica.functions.markup import STATUS_OK, decode_escaped_markup, markup_elements, repair_markup
from thematica.functions.text import is_blank
from thematica.operators import scoring as sc
from thematica.operators.companies import company_key
from thematica.operators.enrichment import fund_org_name, prepend_fund_metadata
from thematica.operators.markup_rows import ROW_KEY
from thematica.operators.phrases import text_words
from thematica.plans.score_queries import company_theme_exposure
from thematica.session import spread
from thematica.sources import tables


def _holds(text: Column, theme: Column) -> Column:
    """Whether the words of ``theme`` stand in ``text`` one after another."""
    def spaced(words: Column) -> Column:
        return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    return F.coalesce(F.contains(spaced(text_words(text)), spaced(theme)), F.lit(False))


def fund_name_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes that a fund's name or description promises, and whether its filings show them.

    Every fund meets the themes of the catalog, which is a fixed list held in
    one array, so funds are not joined with themes.
    """
    themes = sc.exported_topics(tables.theme_catalog(spark, data_dir), "signed").select(
        "topic", text_words(F.col("topic")).alias("words")).where(F.size("words") > 0).distinct()
    listed = themes.select(F.collect_list(F.struct("topic", "words"))).scalar()
    funds = tables.security_master(spark, data_dir).select("ticker", "short_name", "short_desc", F.explode(listed).alias("t"))
    promised = funds.select("ticker", F.col("t.topic").alias("topic"), "short_name",
                            _holds(F.col("short_name"), F.col("t.words")).alias("in_name"),
                            _holds(F.col("short_desc"), F.col("t.words")).alias("in_desc")).where("in_name or in_desc")
    rows = tables.extractions(spark, data_dir, [*ROW_KEY, "main_company"]).distinct()
    volume = rows.groupBy("main_company").agg(F.count(F.lit(1)).alias("n"))
    named = promised.withColumn("main_company", fund_org_name(F.col("ticker"))).join(volume, "main_company", "left").join(
        company_theme_exposure(spark, data_dir).select("main_company", "topic", "exposure"), ["main_company", "topic"], "left")
    n, exposure = F.coalesce("n", F.lit(0)), F.coalesce("exposure", F.lit(0.0))
    return named.select("ticker", "topic", "short_name", "in_name", "in_desc", n.cast("long").alias("n_extractions"),
                        exposure.alias("exposure"), F.when(n > 0, exposure > 0).alias("kept"))


def point_in_time(scores: DataFrame, filings: DataFrame) -> DataFrame:
    """Scores of each company's latest filing at every month end since its first.

    ``filings`` has (main_company, day), ``scores`` the themes of each.  A
    filing holds from the end of its month to that of the company's next
    filing; months in which nobody filed are left out.
    """
    month = F.last_day("day")
    monthly = filings.groupBy("main_company", month.alias("from_month")).agg(F.max("day").alias("day"))
    following = F.lead("from_month").over(Window.partitionBy("main_company").orderBy("from_month"))
    months = filings.select(F.array_sort(F.collect_set(month))).scalar()
    held = monthly.withColumn("until", following).withColumn("months", months)
    valid = F.filter("months", lambda m: (m >= F.col("from_month")) & F.coalesce(m < F.col("until"), F.lit(True)))
    return (held.select("main_company", "day", F.explode(valid).alias("month_end")).join(scores, ["main_company", "day"])
            .select("main_company", "month_end", "topic", F.col("day").alias("filing_day"), "score"))


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed theme scores of every company as known at each month end."""
    rows = tables.extractions(spark, data_dir).withColumn("article_date", calendar_day(F.col("article_date")).cast("string"))
    rows = rows.where(F.col("main_company").isNotNull() & F.col("article_date").isNotNull())
    day = F.col("article_date").cast("date").alias("day")
    scores = sc.score_extractions(rows, tables.theme_catalog(spark, data_dir), "signed").where("score != 0")
    return point_in_time(scores.select("main_company", day, "topic", "score"), rows.select("main_company", day).distinct())


def prepare_annotator_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings that have no usable annotation yet, each once, with the fund's name and description in front."""
    def identity(rows: DataFrame) -> DataFrame:
        return rows.withColumn("company_key", company_key(F.col("organization_name"))).withColumn(
            "day", calendar_day(F.col("article_date")))

    annotator = tables.annotator_results(spark, data_dir, ["organization_name", "article_date", "annotated_text"])
    markup = repair_markup(decode_escaped_markup(F.col("annotated_text")), drop_rule_tags=False)
    status = identity(spread(annotator)).select("company_key", "day", markup_elements(())(markup)["status"].alias("status"))
    known = status.where(F.col("company_key").isNotNull() & F.col("day").isNotNull()).groupBy("company_key", "day").agg(
        F.count_if(F.col("status") == STATUS_OK).alias("n_usable"), F.count_if(F.col("status") != STATUS_OK).alias("n_failed"))
    filings = tables.fund_corpus(spark, data_dir).where(~is_blank(F.col("article_text"))).dropDuplicates(["url"])
    waiting = (identity(filings).join(known, ["company_key", "day"], "left")
               .where(F.coalesce("n_usable", F.lit(0)) == 0)
               .select("url", F.coalesce("n_failed", F.lit(0)).alias("n_failed")))
    return prepend_fund_metadata(filings, tables.security_master(spark, data_dir)).join(waiting, "url").select(
        "organization_name", "ticker", "article_date", "url", "article_text", "n_failed")
