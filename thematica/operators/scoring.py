"""Theme scoring: row weights, profile aggregation, normalisation and evidence.

Four scoring profiles share one pipeline and differ only in data:

=========  =====================  ======================  ==========  =========  =========
profile    hit count              row weight from         combine     normalise  evidence
=========  =====================  ======================  ==========  =========  =========
event      elements, any scope    event type              sum         min-max    none
section    elements, 'sentence'   markup flags            sum         min-max    sentence
peak       elements, 'sentence'   markup flags            max         no         sentence
signed     flag, sentence/para.   event type, negation    extreme     no         snippet
=========  =====================  ======================  ==========  =========  =========

Scores are kept long and sparse (one row per extraction and topic hit) until
the final aggregate, which is made dense over the profile's exported catalog
topics of the (small, fixed-size) catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thematica.functions.literals import parse_properties
from thematica.functions.text import evidence_snippet, unicode_trim
from thematica.operators.markup_rows import ROW_KEY, SIGNED_SCOPES, parsed_rows, topic_summary_array
from thematica.session import materialize, spread

# Profile weights.  Event profile: every hit counts 5, times 0.2 for event types
# naming a catch rule and times 2 for forecasts.
EVENT_HIT_WEIGHT = 5.0
EVENT_CATCH_FACTOR = 0.2
EVENT_FORECAST_FACTOR = 2.0
# Section and peak profiles: factors for flags found in the markup text.
SECTION_CATCH_FACTOR = 0.002
PEAK_CATCH_FACTOR = 0.1
INVESTMENT_OBJECTIVE_FACTOR = 3.0
PRINCIPAL_STRATEGY_FACTOR = 2.0
# Signed profile: weight per event type, 0.03 for all others, -1 for negation.
SIGNED_EVENT_TYPE_WEIGHTS = {
    "OS IS Investment Objective": 1.0,
    "OS IS short name": 1.0,
    "OS IS Principle Strategy": 0.6,
}
SIGNED_OTHER_WEIGHT = 0.03
NEGATION_FACTOR = -1.0

BATCH_GROUP = ["main_company", "article_date"]
API_GROUP = ["ticker", "event_date"]


@dataclass(frozen=True)
class Profile:
    name: str
    count: str          # topic-row column holding the hit count
    weight: str         # topic-row column holding the row weight
    combine: str        # 'sum', 'max' or 'signed'
    normalize: bool
    evidence: str | None  # None, 'sentence' or 'snippet'


PROFILES = {
    "event": Profile("event", "n_any", "w_event", "sum", True, None),
    "section": Profile("section", "n_sentence", "w_section", "sum", True, "sentence"),
    "peak": Profile("peak", "n_sentence", "w_peak", "max", False, "sentence"),
    "signed": Profile("signed", "n_signed", "w_signed", "signed", False, "snippet"),
}


def _contains_ci(text: Column, needle: str) -> Column:
    return F.coalesce(F.contains(F.lower(text), F.lit(needle.lower())), F.lit(False))


def _factor(cond: Column, factor: float) -> Column:
    return F.when(cond, F.lit(factor)).otherwise(F.lit(1.0))


def event_weight(event_type: Column) -> Column:
    return (F.lit(EVENT_HIT_WEIGHT)
            * _factor(_contains_ci(event_type, "catch"), EVENT_CATCH_FACTOR)
            * _factor(_contains_ci(event_type, "forecast"), EVENT_FORECAST_FACTOR))


def flag_weight(flag_text: Column, catch_factor: float) -> Column:
    return (_factor(_contains_ci(flag_text, "_catch"), catch_factor)
            * _factor(_contains_ci(flag_text, "prop_investmentobj"), INVESTMENT_OBJECTIVE_FACTOR)
            * _factor(_contains_ci(flag_text, "prop_principlestrat"), PRINCIPAL_STRATEGY_FACTOR))


def signed_weight(event_type: Column, flag_text: Column) -> Column:
    w = F.lit(SIGNED_OTHER_WEIGHT)
    for name, value in reversed(list(SIGNED_EVENT_TYPE_WEIGHTS.items())):
        w = F.when(event_type == name, F.lit(value)).otherwise(w)
    return w * _factor(_contains_ci(flag_text, "prop_negation_event"), NEGATION_FACTOR)


def _weights(event_type: Column, flag_text: Column) -> list[Column]:
    return [
        event_weight(event_type).alias("w_event"),
        flag_weight(flag_text, SECTION_CATCH_FACTOR).alias("w_section"),
        flag_weight(flag_text, PEAK_CATCH_FACTOR).alias("w_peak"),
        signed_weight(event_type, flag_text).alias("w_signed"),
    ]


def extraction_topic_rows(extractions: DataFrame, dedupe: bool = True, with_text: bool = True) -> DataFrame:
    """One row per distinct extraction row and hit topic, with every profile's
    count and weight.  Copies of a delivered row are removed here unless
    ``dedupe`` is off (for consumers whose aggregates ignore copies).  Without
    ``with_text`` a hash stands for the row's texts, so they are not shuffled."""
    texts = ["extraction", "sentence", "polarity"]
    rows = parsed_rows(extractions, BATCH_GROUP + ["event_type", "sentence", "polarity"])
    kept = [*ROW_KEY, *BATCH_GROUP, *(texts if with_text else ["text_hash"]), "w_event", "w_section", "w_peak", "w_signed"]
    # The weights are the same for all topics of a row, so they are computed before it is split.
    weighted = rows.withColumn("text_hash", F.xxhash64(*texts)).select(
        "*", *_weights(F.col("event_type"), F.col("annotated_sentence"))).select(*kept, "hits")
    out = weighted.select(*kept, F.explode(topic_summary_array(F.col("hits"))).alias("t")).select(
        *kept,
        F.col("t.topic").alias("catalog_topic"),
        F.col("t.n_any").cast("double").alias("n_any"),
        F.col("t.n_sentence").cast("double").alias("n_sentence"),
        F.col("t.in_signed_scope").cast("double").alias("n_signed"))
    # Delivered copies are identical in every column, so a hash distinct
    # over the projected row removes them.
    return out.distinct() if dedupe else out


def api_topic_counts(api: DataFrame) -> DataFrame:
    """api rows with ``parsed`` and ``topic_counts``: array<struct<topic, n>>."""
    parsed = spread(api).withColumn("p", parse_properties(F.col("properties")))
    keys = F.col("p.topic_keys")
    counts = F.transform(F.array_distinct(keys),
                         lambda k: F.struct(k.alias("topic"),
                                            F.size(F.filter(keys, lambda x: x == k)).alias("n")))
    return parsed.withColumn("parsed", F.col("p.parsed")).withColumn("topic_counts", counts).drop("p")


def api_topic_rows(api: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct API event and topic key, with profile counts and weights, and columns to ``keep``."""
    rows = api_topic_counts(api.select("event_id", "company_name", *API_GROUP, "event_name", "properties", *keep))
    exploded = rows.select(
        "event_id", "company_name", *API_GROUP, *keep,
        *_weights(F.col("event_name"), F.col("event_name")),
        F.explode("topic_counts").alias("t"))
    n = F.col("t.n").cast("double")
    out = exploded.select(
        "event_id", "company_name", *API_GROUP, *keep, "w_event", "w_section", "w_peak", "w_signed",
        F.col("t.topic").alias("catalog_topic"), n.alias("n_any"), n.alias("n_sentence"),
        F.lit(1.0).alias("n_signed"))
    return out.distinct()


def exported_topics(catalog: DataFrame, profile: str) -> DataFrame:
    """(catalog_topic, topic) for a profile's exported themes, topic being the output name."""
    return (catalog.where((F.col("profile") == profile) & F.col("exported"))
            .select(F.col("topic").alias("catalog_topic"),
                    unicode_trim(F.col("display_name")).alias("topic")))


def shown_topics(extractions: DataFrame, catalog: DataFrame, keep: list[str]) -> DataFrame:
    """Every distinct extraction row with each exported signed theme that it shows: row key, ``keep``, topic."""
    rows = parsed_rows(extractions, keep)
    scoped = F.filter("hits", lambda h: h["scope"].isin(*SIGNED_SCOPES))
    topics = F.array_distinct(F.transform(scoped, lambda h: h["topic"]))
    shown = rows.select(*ROW_KEY, *keep, F.explode(topics).alias("catalog_topic"))
    return shown.join(exported_topics(catalog, "signed"), "catalog_topic").drop("catalog_topic").distinct()


def row_scores(topic_rows: DataFrame, catalog: DataFrame, profile: Profile) -> DataFrame:
    """Non-zero weighted row scores of catalog topics; ``topic`` is the output name.

    The catalog is a small fixed-size dimension, so Spark broadcasts it on its
    size estimate; topics outside the catalog drop out in the join.
    """
    names = exported_topics(catalog, profile.name)
    hits = topic_rows.where(F.col(profile.count) > 0)
    joined = hits.join(names, "catalog_topic")
    return joined.withColumn("row_score", F.col(profile.count) * F.col(profile.weight))


def _not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def extremes() -> Column:
    """Largest and smallest row score of a group and topic; topics without hits count as 0 in both."""
    return F.struct(F.greatest(F.max("row_score"), F.lit(0.0)).alias("hi"),
                    F.least(F.min("row_score"), F.lit(0.0)).alias("lo"))


def combined(combine: str) -> Column:
    """A profile's way to make one score of a group's row scores of a topic."""
    if combine == "sum":
        return F.sum("row_score")
    hi, lo = extremes()["hi"], extremes()["lo"]
    if combine == "max":
        return hi
    if combine == "signed":
        return F.when(F.abs(lo) > hi, lo).otherwise(hi)
    raise ValueError(f"unknown combine {combine!r}")


def group_scores(scored: DataFrame, groups: DataFrame, keys: list[str], value: Column,
                 carry: list[str] | None = None) -> DataFrame:
    """One row per group with ``scores``: ``value``, aggregated over row scores, of each topic that it hits.

    A group holds at most one entry per catalog topic.
    """
    hits = (scored.where(_not_null(keys)).groupBy(*keys, "topic").agg(value.alias("value"))
            .select(*keys, F.struct("topic", "value").alias("hit")))
    rows = hits.unionByName(groups.select(*keys, *(carry or [])), allowMissingColumns=True)
    return rows.groupBy(*keys).agg(F.map_from_entries(F.collect_list("hit")).alias("scores"),
                                   *[F.max(c).alias(c) for c in carry or []])


def topic_names(catalog: DataFrame, profile: str) -> Column:
    """The profile's exported topics as one array (a scalar subquery, evaluated once)."""
    return exported_topics(catalog, profile).select(F.collect_set("topic")).scalar()


def score_of(scores: Column, topic: Column, zero: Column | None = None) -> Column:
    """A topic's entry in ``scores``; 0 (or ``zero``) without one."""
    return F.coalesce(F.try_element_at(scores, topic), F.lit(0.0) if zero is None else zero)


def combine_scores(scored: DataFrame, groups: DataFrame, catalog: DataFrame, profile: Profile, keys: list[str],
                   carry: list[str] | None = None) -> DataFrame:
    """Score of every group and exported topic of the profile, 0 where nothing hits.

    Only hits are aggregated.  The result, groups x exported topics by
    definition, is spread out last, so no task has to hold it.
    """
    grouped = group_scores(scored, groups, keys, combined(profile.combine), carry)
    name = "raw_score" if profile.combine == "sum" else "score"
    return (grouped.withColumn("topics", topic_names(catalog, profile.name))
            .select(*keys, *(carry or []), F.inline(F.transform("topics", lambda t: F.struct(
                t.alias("topic"), score_of(F.col("scores"), t).alias(name))))))


def minmax_by_topic(agg: DataFrame, raw: str = "raw_score", out: str = "score") -> DataFrame:
    """(raw - min) / (max - min) per topic over all groups; null when constant.

    One statistics row per catalog topic, so the broadcast is bounded by the
    catalog size.
    """
    stats = agg.groupBy("topic").agg(F.min(raw).alias("_min"), F.max(raw).alias("_max"))
    joined = agg.join(F.broadcast(stats), "topic")
    span = F.col("_max") - F.col("_min")
    score = F.when(span != 0, (F.col(raw) - F.col("_min")) / span)
    return joined.withColumn(out, score).drop("_min", "_max")


def best_sentences(scored: DataFrame) -> DataFrame:
    """Per company and topic, the sentence of the row with the highest row score
    (ties: smallest report_file, record_no).  Partial aggregation keeps one
    candidate per key and task, so a hot company does not skew the shuffle."""
    order = F.struct((-F.col("row_score")).alias("s"), "report_file", "record_no")
    return (scored.where(F.col("main_company").isNotNull())
            .groupBy("main_company", "topic")
            .agg(F.min_by("sentence", order).alias("best_sentence")))


def extreme_snippets(scored: DataFrame, keys: tuple[str, ...] = ("main_company", "topic")) -> DataFrame:
    """Per ``keys`` (company and topic unless given), the snippet of the highest
    and of the lowest row."""
    row = F.struct("sentence", "extraction")
    high = F.struct((-F.col("row_score")).alias("s"), "report_file", "record_no")
    low = F.struct(F.col("row_score").alias("s"), "report_file", "record_no")
    best = (scored.where(_not_null(list(keys)))
            .groupBy(*keys)
            .agg(F.min_by(row, high).alias("_top"), F.min_by(row, low).alias("_bottom")))
    return best.select(
        *keys,
        evidence_snippet(F.col("_top.sentence"), F.col("_top.extraction")).alias("top_snippet"),
        evidence_snippet(F.col("_bottom.sentence"), F.col("_bottom.extraction")).alias("bottom_snippet"))


def batch_groups(extractions: DataFrame) -> DataFrame:
    return extractions.select(*BATCH_GROUP).where(_not_null(BATCH_GROUP)).distinct()


def api_groups(api: DataFrame) -> DataFrame:
    """(ticker, event_date) groups with the largest non-null company name."""
    return (api.where(_not_null(API_GROUP)).groupBy(*API_GROUP)
            .agg(F.max("company_name").alias("company_name")))


def score_extractions(extractions: DataFrame, catalog: DataFrame, profile_name: str,
                      topic_rows: DataFrame | None = None, with_evidence: bool = True) -> DataFrame:
    """By-date aggregate of one profile over extraction rows.

    Returns main_company, article_date, topic and ``raw_score`` + ``score``
    (event, section) or ``score`` (peak, signed), plus ``evidence`` for the
    section and peak profiles unless ``with_evidence`` is off.
    """
    profile = PROFILES[profile_name]
    sentences = with_evidence and profile.evidence == "sentence"
    if topic_rows is None:
        topic_rows = materialize(extraction_topic_rows(extractions, with_text=sentences), "topic-rows")
    scored = row_scores(topic_rows, catalog, profile)
    agg = combine_scores(scored, batch_groups(extractions), catalog, profile, BATCH_GROUP)
    if profile.normalize:
        agg = minmax_by_topic(agg)
    if sentences:
        agg = (agg.join(best_sentences(scored), ["main_company", "topic"], "left")
               .withColumn("evidence", F.when(F.col("score") > 0, F.col("best_sentence"))
                           .otherwise(F.lit("")))
               .drop("best_sentence"))
    return agg


def first_date_signed_scores(extractions: DataFrame, catalog: DataFrame,
                             topic_rows: DataFrame | None = None) -> DataFrame:
    """Signed scores of each company's smallest article_date, with snippets."""
    if topic_rows is None:
        topic_rows = materialize(extraction_topic_rows(extractions), "topic-rows")
    profile = PROFILES["signed"]
    scored = row_scores(topic_rows, catalog, profile)
    first = (extractions.select(*BATCH_GROUP).where(_not_null(BATCH_GROUP))
             .groupBy("main_company").agg(F.min("article_date").alias("article_date")))
    kept = scored.join(first, BATCH_GROUP, "left_semi")
    agg = combine_scores(kept, first, catalog, profile, BATCH_GROUP)
    snippets = extreme_snippets(scored)
    evidence = (F.when(F.col("score") > 0, F.col("top_snippet"))
                .when(F.col("score") < 0, F.col("bottom_snippet"))
                .otherwise(F.lit("")))
    return (agg.join(snippets, ["main_company", "topic"], "left")
            .select(*BATCH_GROUP, "topic", "score", evidence.alias("evidence")))


def signed_scores_with_dated_evidence(extractions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Signed scores of every company and filing date, each with the snippet of
    that date's highest (positive score) or lowest (negative score) row."""
    topic_rows = materialize(extraction_topic_rows(extractions), "topic-rows")
    scored = row_scores(topic_rows, catalog, PROFILES["signed"])
    agg = score_extractions(extractions, catalog, "signed", topic_rows=topic_rows)
    snippets = extreme_snippets(scored, ("main_company", "article_date", "topic"))
    evidence = (F.when(F.col("score") > 0, F.col("top_snippet"))
                .when(F.col("score") < 0, F.col("bottom_snippet"))
                .otherwise(F.lit("")))
    return (agg.join(snippets, [*BATCH_GROUP, "topic"], "left")
            .select(*BATCH_GROUP, "topic", "score", evidence.alias("evidence")))


def score_api(api: DataFrame, catalog: DataFrame, profile_name: str,
              topic_rows: DataFrame | None = None) -> DataFrame:
    """By-(ticker, event_date) aggregate of one profile over API events."""
    profile = PROFILES[profile_name]
    if topic_rows is None:
        topic_rows = materialize(api_topic_rows(api), "api-topic-rows")
    scored = row_scores(topic_rows, catalog, profile)
    agg = combine_scores(scored, api_groups(api), catalog, profile, API_GROUP, ["company_name"])
    if profile.normalize:
        agg = minmax_by_topic(agg)
    return agg
