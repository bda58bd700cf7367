"""Scoring queries: the four batch profiles, their API variants and the
reports built on signed scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thematica.functions.dates import calendar_day, iso_day_prefix
from thematica.functions.text import is_blank
from thematica.operators import scoring as sc
from thematica.operators.enrichment import unambiguous_tickers
from thematica.operators.markup_rows import ROW_KEY
from thematica.session import materialize
from thematica.sources import tables

BY_DATE = ["main_company", "article_date", "topic"]
API_KEY = ["ticker", "event_date", "company_name", "topic"]


def _inputs(spark: SparkSession, data_dir: str):
    return tables.extractions(spark, data_dir), tables.theme_catalog(spark, data_dir)


def score_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted topic counts per company and date, summed and min-max normalised per topic."""
    ext, cat = _inputs(spark, data_dir)
    return sc.score_extractions(ext, cat, "event").select(*BY_DATE, "raw_score", "score")


def score_section_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence-scoped hits weighted by section flags, summed, normalised, with evidence."""
    ext, cat = _inputs(spark, data_dir)
    return sc.score_extractions(ext, cat, "section").select(*BY_DATE, "raw_score", "score", "evidence")


def score_peak_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest sentence-scoped weighted hit per company, date and topic, with evidence."""
    ext, cat = _inputs(spark, data_dir)
    return sc.score_extractions(ext, cat, "peak").select(*BY_DATE, "score", "evidence")


def aggregate_signed_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed extreme per company, filing date and topic, all dates kept."""
    ext, cat = _inputs(spark, data_dir)
    return sc.score_extractions(ext, cat, "signed").select(*BY_DATE, "score")


def score_signed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's first filing date scored with signed weights, with evidence snippets."""
    ext, cat = _inputs(spark, data_dir)
    return sc.first_date_signed_scores(ext, cat)


def _api(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    api = tables.api_extractions(spark, data_dir)
    return sc.score_api(api, tables.theme_catalog(spark, data_dir), profile)


def score_event_profile_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-profile scores of API events per ticker and event date."""
    return _api(spark, data_dir, "event").select(*API_KEY, "raw_score", "score")


def score_section_profile_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section-profile weights over API events, summed and normalised."""
    return _api(spark, data_dir, "section").select(*API_KEY, "raw_score", "score")


def score_peak_profile_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest weighted topic count of API events per group."""
    return _api(spark, data_dir, "peak").select(*API_KEY, "score")


def score_signed_profile_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed extreme of API events per ticker, event date and topic."""
    return _api(spark, data_dir, "signed").select(*API_KEY, "score")


def api_vs_batch_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed score per ticker, calendar day and theme from the API feed next to
    the one computed from the result files, to find feed gaps.

    Result-file companies take their corpus ticker (names with more than one
    ticker are left out); both sides are recomputed from row scores per
    (ticker, day), so several companies or date spellings of one ticker and
    day combine exactly.  ``status`` is ``api_only`` or ``batch_only`` when
    one side has no such ticker and day, else ``agree`` or ``differ``.
    """
    ext, cat = _inputs(spark, data_dir)
    signed = sc.PROFILES["signed"]
    key = ["ticker", "day"]
    tickers = (unambiguous_tickers(tables.fund_corpus(spark, data_dir, ["organization_name", "ticker"]))
               .where(F.col("ticker").isNotNull()).withColumnRenamed("organization_name", "main_company"))

    topic_rows = materialize(sc.extraction_topic_rows(ext, with_text=False), "topic-rows")
    batch_rows = (sc.row_scores(topic_rows, cat, signed).join(tickers, "main_company")
                  .withColumn("day", calendar_day(F.col("article_date"))))
    batch_groups = (sc.batch_groups(ext).join(tickers, "main_company")
                    .select("ticker", calendar_day(F.col("article_date")).alias("day"))
                    .where(F.col("day").isNotNull()).distinct())
    batch = sc.group_scores(batch_rows, batch_groups, key, sc.combined(signed.combine))

    api = tables.api_extractions(spark, data_dir)
    api_rows = (sc.row_scores(sc.api_topic_rows(api), cat, signed)
                .withColumn("day", iso_day_prefix(F.col("event_date"))))
    api_groups = (api.select("ticker", iso_day_prefix(F.col("event_date")).alias("day"))
                  .where(F.col("ticker").isNotNull() & F.col("day").isNotNull()).distinct())
    feed = sc.group_scores(api_rows, api_groups, key, sc.combined(signed.combine))

    # The sides meet once per ticker and day; their scores are spread over the topics after that.
    sides = batch.withColumnRenamed("scores", "batch").join(feed.withColumnRenamed("scores", "api"), key, "full")

    def score(side: str, topic: Column) -> Column:
        return F.when(F.col(side).isNotNull(), sc.score_of(F.col(side), topic))

    joined = sides.withColumn("topics", sc.topic_names(cat, signed.name)).select(*key, F.inline(F.transform(
        "topics", lambda t: F.struct(t.alias("topic"), score("batch", t).alias("batch_score"),
                                     score("api", t).alias("api_score")))))
    difference = F.col("api_score") - F.col("batch_score")
    status = (F.when(F.col("batch_score").isNull(), F.lit("api_only"))
              .when(F.col("api_score").isNull(), F.lit("batch_only"))
              .when(F.abs(difference) <= 1e-9, F.lit("agree"))
              .otherwise(F.lit("differ")))
    return joined.select(*key, "topic", "batch_score", "api_score", difference.alias("difference"),
                         status.alias("status"))


def detail_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row weighted topic scores of every batch profile, long and sparse."""
    ext, cat = _inputs(spark, data_dir)
    rows = materialize(sc.extraction_topic_rows(ext, with_text=False), "topic-rows")
    parts = []
    for name, profile in sc.PROFILES.items():
        scored = sc.row_scores(rows, cat, profile)
        parts.append(scored.select(F.lit(name).alias("profile"), *ROW_KEY, "main_company",
                                   "article_date", "topic", "row_score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("row_score") != 0)


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four profile scores of each company, date and topic side by side."""
    ext, cat = _inputs(spark, data_dir)
    rows = materialize(sc.extraction_topic_rows(ext, with_text=False), "topic-rows")
    parts = []
    for name in ["event", "section", "peak", "signed"]:
        scored = sc.score_extractions(ext, cat, name, topic_rows=rows, with_evidence=False)
        parts.append(scored.select(*BY_DATE, F.lit(name).alias("profile"), "score"))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    pick = {name: F.max(F.when(F.col("profile") == name, F.col("score"))).alias(f"{name}_score")
            for name in ["event", "section", "peak", "signed"]}
    return stacked.groupBy(*BY_DATE).agg(*pick.values())


# Fixed tiers of the optional signed-score recode, as (score, tier).
SIGNED_TIERS = [(3.0, 1.0), (2.0, 0.66), (1.0, 0.33), (0.1, 0.03)]


def normalize_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed by-date scores recoded into fixed tiers in a single pass."""
    agg = aggregate_signed_by_date(spark, data_dir)
    tier = F.col("score")
    for value, recoded in reversed(SIGNED_TIERS):
        tier = F.when(F.col("score") == value, F.lit(recoded)).otherwise(tier)
    return agg.withColumn("tier_score", tier)


def signed_row_scores(spark: SparkSession, data_dir: str, with_text: bool = False) -> DataFrame:
    """Distinct extraction rows with their non-zero signed row score per exported topic."""
    ext, cat = _inputs(spark, data_dir)
    return sc.row_scores(sc.extraction_topic_rows(ext, with_text=with_text), cat, sc.PROFILES["signed"])


def exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = signed_row_scores(spark, data_dir).where(F.col("main_company").isNotNull())
    agg = scored.groupBy("main_company", "topic").agg(
        F.max("row_score").alias("_hi"), F.min("row_score").alias("_lo"),
        F.count(F.lit(1)).alias("n_hit_rows"))
    exposure = F.when(F.abs("_lo") > F.col("_hi"), F.col("_lo")).otherwise(F.col("_hi"))
    return agg.select("main_company", "topic", exposure.alias("exposure"), "n_hit_rows")


def company_theme_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """One signed exposure per company and theme over all filings and dates."""
    return exposures(spark, data_dir).where(F.col("exposure") != 0)


def top_funds_per_theme(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k companies with the strongest positive exposure per theme.

    The rank filter lets Spark insert a partial per-task top-k ahead of the
    shuffle, so no task ever holds all companies of a theme.
    """
    pos = company_theme_exposure(spark, data_dir).where(F.col("exposure") > 0)
    w = Window.partitionBy("topic").orderBy(F.col("exposure").desc(), F.col("main_company").asc())
    ranked = pos.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("topic", F.col("rank").cast("int"), "main_company", "exposure")


def fund_theme_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes each security-master fund is exposed to, with the supporting sentence."""
    scores = score_signed_profile(spark, data_dir).where(F.col("score") != 0)
    funds = tables.security_master(spark, data_dir).select(
        "ticker", "short_name", F.concat(F.lit("[TICKER]"), F.col("ticker")).alias("main_company"))
    return scores.join(funds, "main_company").select(
        "ticker", "short_name", "article_date", "topic", "score", "evidence")


def theme_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and extractions mentioning each theme per calendar month."""
    scored = signed_row_scores(spark, data_dir)
    day = calendar_day(F.col("article_date"))
    monthly = scored.withColumn("month", F.date_format(day, "yyyy-MM")).where(F.col("month").isNotNull())
    return monthly.groupBy("topic", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("main_company").alias("n_companies"),
        F.count_if(F.col("row_score") < 0).alias("n_negative"))


def polarity_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported polarity of the extractions carrying each theme."""
    scored = signed_row_scores(spark, data_dir, with_text=True)
    pol = F.col("polarity")
    blank = is_blank(pol)
    return scored.groupBy("topic").agg(
        F.count_if(pol == "POSITIVE").alias("n_positive"),
        F.count_if(pol == "NEGATIVE").alias("n_negative"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(~blank & (pol != "POSITIVE") & (pol != "NEGATIVE")).alias("n_other"))


def score_changes_between_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each company's signed theme score moves from one filing date to the next."""
    agg = aggregate_signed_by_date(spark, data_dir).withColumn("day", calendar_day(F.col("article_date")))
    agg = agg.where(F.col("day").isNotNull())
    w = Window.partitionBy("main_company", "topic").orderBy("day", "article_date")
    prev = (agg.withColumn("prev_article_date", F.lag("article_date").over(w))
            .withColumn("prev_score", F.lag("score").over(w)))
    changed = prev.where(F.col("prev_article_date").isNotNull() & (F.col("score") != F.col("prev_score")))
    return changed.select("main_company", "topic", "article_date", "prev_article_date", "score",
                          "prev_score", (F.col("score") - F.col("prev_score")).alias("change"))


def evidence_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed score of every company, filing date and theme with the sentence
    piece that supports it on that date (not over all of the company's dates)."""
    ext, cat = _inputs(spark, data_dir)
    return sc.signed_scores_with_dated_evidence(ext, cat)


def exposure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine distance between a company's signed theme vectors on consecutive
    filing dates, to flag funds whose stated themes changed.

    Signed scores may be negative, so the distance lies in [0, 2]; it is null
    when either vector has no non-zero theme.  Dates are ordered as calendar
    days (unreadable dates are left out).  Each (company, date) becomes one
    row holding a sparse theme -> score map, at most one entry per catalog
    topic, and a single window per company pairs it with the previous date,
    so the window runs over dates, never over extraction rows.
    """
    agg = aggregate_signed_by_date(spark, data_dir).withColumn("day", calendar_day(F.col("article_date")))
    entry = F.when(F.col("score") != 0, F.struct("topic", "score"))
    vectors = (agg.where(F.col("day").isNotNull())
               .groupBy("main_company", "article_date", "day")
               .agg(F.map_from_entries(F.collect_list(entry)).alias("v")))
    w = Window.partitionBy("main_company").orderBy("day", "article_date")
    paired = (vectors.withColumn("prev_article_date", F.lag("article_date").over(w))
              .withColumn("prev_v", F.lag("v").over(w))
              .where(F.col("prev_article_date").isNotNull()))

    def sum_squares(m):
        return F.aggregate(F.map_values(m), F.lit(0.0), lambda acc, x: acc + x * x)

    dot = F.aggregate(F.map_entries("v"), F.lit(0.0), lambda acc, e: acc + e["value"] * F.coalesce(
        F.try_element_at(F.col("prev_v"), e["key"]), F.lit(0.0)))
    aa, bb = sum_squares(F.col("v")), sum_squares(F.col("prev_v"))
    distance = F.when((aa > 0) & (bb > 0), F.lit(1.0) - dot / (F.sqrt(aa) * F.sqrt(bb)))
    return paired.select("main_company", "article_date", "prev_article_date",
                         F.size("v").cast("long").alias("n_themes"),
                         F.size("prev_v").cast("long").alias("n_prev_themes"),
                         distance.alias("cosine_distance"))


# Scopes each profile reads topic attributes from.
PROFILE_SCOPE_COUNTS = {"event": "n_any", "section": "n_sentence", "peak": "n_sentence", "signed": "n_signed"}


def profile_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic keys carried in a profile's scopes that its catalog lacks."""
    ext, cat = _inputs(spark, data_dir)
    rows = sc.extraction_topic_rows(ext, with_text=False)
    per_profile = F.array(*[F.when(F.col(c) > 0, F.lit(p)) for p, c in PROFILE_SCOPE_COUNTS.items()])
    stacked = rows.select(*ROW_KEY, "main_company", "catalog_topic",
                          F.explode(F.filter(per_profile, lambda p: p.isNotNull())).alias("profile"))
    known = cat.select("profile", F.col("topic").alias("catalog_topic"))
    gaps = stacked.join(known, ["profile", "catalog_topic"], "left_anti")
    return gaps.groupBy("profile", F.col("catalog_topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("main_company").alias("n_companies"))


# log2 of the HLL sketch's bucket count for approximate distinct counts.
HLL_LG_BUCKETS = 14


def approx_companies_per_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct companies carrying each theme.

    Uses mergeable HLL sketches (2^14 buckets, about 0.8% relative standard
    error) built map-side per theme.  Small cardinalities are kept as exact
    hash lists inside the sketch, so rare themes are not hit by bucket
    collisions the way a dense HyperLogLog would be.
    """
    scored = signed_row_scores(spark, data_dir)
    sketch = F.hll_sketch_agg("main_company", F.lit(HLL_LG_BUCKETS))
    return scored.groupBy("topic").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_companies"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive event-profile sums per theme."""
    raw = score_event_profile(spark, data_dir).where(F.col("raw_score") > 0)
    q = F.percentile_approx("raw_score", [0.5, 0.9], 10000)
    return raw.groupBy("topic").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "topic", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
