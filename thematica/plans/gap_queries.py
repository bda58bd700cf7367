"""Queries that show what catalogs, annotator and feed miss or bring late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thematica.functions.dates import calendar_day
from thematica.functions.text import unicode_trim
from thematica.operators import scoring as sc
from thematica.operators.companies import company_key
from thematica.operators.markup_rows import ROW_KEY
from thematica.operators.phrases import runs_of, word_line
from thematica.plans.score_queries import PROFILE_SCOPE_COUNTS
from thematica.session import materialize
from thematica.sources import tables

# Similarities this close count as equal.
SAME_SIMILARITY = 1e-9


def suggest_topic_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each topic key that a profile's catalog lacks, the catalog theme that marks the most similar phrases.

    Topics are compared by the cosine of their phrase counts.  They meet
    through the phrases that both mark, at most as many pairs per phrase as the
    profile has keys.
    """
    rows = sc.extraction_topic_rows(tables.extractions(spark, data_dir))
    profiles = F.array_compact(F.array(*[F.when(F.col(c) > 0, F.lit(p)) for p, c in PROFILE_SCOPE_COUNTS.items()]))
    phrase = F.lower(unicode_trim(F.col("extraction")))
    counts = (rows.select(F.explode(profiles).alias("profile"), F.col("catalog_topic").alias("topic"), phrase.alias("phrase"))
              .groupBy("profile", "topic", "phrase").agg(F.count(F.lit(1)).cast("double").alias("n")))
    listed = tables.theme_catalog(spark, data_dir).select("profile", "topic", F.lit(True).alias("listed"))
    counts = materialize(counts.join(listed, ["profile", "topic"], "left"), "topic-phrases")
    norms = counts.groupBy("profile", "topic").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    unknown = counts.where("listed is null").select("profile", "topic", "phrase", "n")
    known = counts.where("listed").select("profile", "phrase", F.col("topic").alias("candidate"), F.col("n").alias("m"))
    products = (unknown.join(known, ["profile", "phrase"]).groupBy("profile", "topic", "candidate")
                .agg(F.sum(F.col("n") * F.col("m")).alias("product"))
                .join(norms, ["profile", "topic"])
                .join(norms.select("profile", F.col("topic").alias("candidate"), F.col("norm").alias("other")),
                      ["profile", "candidate"]))
    rated = products.groupBy("profile", "topic").agg(F.collect_list(F.struct(
        (F.col("product") / (F.col("norm") * F.col("other"))).alias("similarity"), "candidate")).alias("rated"))
    highest = F.array_max("rated.similarity")
    rated = rated.withColumn("similarity", highest)
    near = F.filter("rated", lambda r: r["similarity"] >= F.col("similarity") - SAME_SIMILARITY)
    best = rated.select("profile", "topic", F.array_min(near["candidate"]).alias("suggested_topic"), "similarity")
    return unknown.select("profile", "topic").distinct().join(best, ["profile", "topic"], "left").select(
        "profile", "topic", "suggested_topic", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def api_score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a ticker's signed theme score had, with the time from and until which it was known.

    The extremes of the row scores only grow as events arrive, so a running
    maximum and minimum over arrival times give the score at each moment.
    """
    keys = [*sc.API_GROUP, "topic"]
    events = sc.api_topic_rows(tables.api_extractions(spark, data_dir), ("received_at",)).dropna(subset=sc.API_GROUP)
    scored = sc.row_scores(events, tables.theme_catalog(spark, data_dir), sc.PROFILES["signed"])
    arrivals = scored.groupBy(*keys, "received_at").agg(F.max("row_score").alias("hi"), F.min("row_score").alias("lo"))
    in_order = Window.partitionBy(*keys).orderBy("received_at")
    hi, lo = F.max("hi").over(in_order), F.min("lo").over(in_order)
    history = arrivals.select(*keys, "received_at", F.when(F.abs(lo) > hi, lo).otherwise(hi).alias("score"))
    changes = history.withColumn("before", F.lag("score").over(in_order)).where(
        F.col("before").isNull() | (F.col("before") != F.col("score")))
    return changes.select(*keys, "score", F.col("received_at").alias("known_from"),
                          F.lead("received_at").over(in_order).alias("known_until"))


def missed_theme_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes that a filing's text names in phrases known from extractions, but none of its extractions shows.

    Texts are cut into one word run per word, as long as the longest phrase.
    Of those that begin like a phrase, the parts as long as phrases are joined
    with the phrases, so neither texts nor phrases need to fit in one task.
    """
    ext = tables.extractions(spark, data_dir)
    filing = [company_key(F.col("main_company")).alias("company_key"), calendar_day(F.col("article_date")).alias("day")]
    shown = materialize(sc.shown_topics(ext, tables.theme_catalog(spark, data_dir), ["main_company", "article_date", "extraction"])
                        .select(*ROW_KEY, *filing, "topic", word_line(F.col("extraction")).alias("phrase")),
                        "shown-topics")
    phrases = materialize(shown.where("phrase != ''").groupBy("phrase", "topic").agg(F.count(F.lit(1)).alias("n"))
                          .groupBy("phrase").agg(F.min_by("topic", F.struct(-F.col("n"), "topic")).alias("topic")), "phrases")
    judged = ext.select(*filing).dropna().distinct()
    corpus = tables.fund_corpus(spark, data_dir, ["url", "organization_name", "article_date", "article_text"]).dropDuplicates(["url"])
    texts = (corpus.select("url", company_key(F.col("organization_name")).alias("company_key"),
                           calendar_day(F.col("article_date")).alias("day"), "article_text")
             .join(judged, ["company_key", "day"])
             .select("url", "company_key", "day", word_line(F.col("article_text")).alias("line")))
    lengths = phrases.select(F.collect_set(F.size(F.split("phrase", " ")))).scalar()
    # Dots, which no phrase holds, make the runs of a text's last words as long as the others.
    padded = F.concat("line", F.repeat(F.lit(" ."), F.col("longest") - 1))
    starts = texts.withColumn("longest", F.array_max(lengths)).select(
        "url", "company_key", "day", F.explode(runs_of(padded, F.col("longest"))).alias("run"))
    first_words = phrases.select(F.substring_index("phrase", " ", 1).alias("first_word")).distinct()
    likely = starts.withColumn("first_word", F.substring_index("run", " ", 1)).join(first_words, "first_word", "left_semi")
    runs = likely.withColumn("lengths", lengths).select("url", "company_key", "day", F.explode(F.transform(
        "lengths", lambda n: F.call_function("substring_index", F.col("run"), F.lit(" "), n))).alias("phrase"))
    # Few runs are phrases, so only those that are get counted.
    mentions = runs.join(phrases, "phrase")
    missed = mentions.join(shown.select("company_key", "day", "topic").distinct(), ["company_key", "day", "topic"], "left_anti")
    return missed.groupBy("url", "company_key", "day", "topic").agg(
        F.array_sort(F.collect_set("phrase")).alias("phrases"), F.count(F.lit(1)).alias("n_mentions"))
