"""Event-type catalogs and whole-document annotator output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thematica.functions.markup import decode_escaped_markup, markup_elements, repair_markup, sentence_events
from thematica.functions.text import unicode_trim
from thematica.session import spread
from thematica.sources import tables

# Metadata slots every event type of a catalog line carries, in order.
CATALOG_SLOTS = [
    "metadata_analyst", "metadata_orgid", "metadata_organization", "metadata_hyperlink",
    "metadata_domicile", "metadata_region", "metadata_broad", "metadata_city",
    "metadata_date", "metadata_specific", "SectionName",
]
# An event mention: '<', optional T/R/U/E letters, 'EVENT_' and the rest of the token.
MENTION = r"<[TRUE]*EVENT_[^ ]+"
# Annotator rows per ranking bucket of the first-seen catalog, and the bucket
# of event types whose first row number is null (ordered before all others).
RANK_BUCKET_ROWS = 1 << 16
NULL_BUCKET = -(1 << 63)
EVENT_PREFIXES = ("TRUEEVENT_", "EVENT_")
SUFFIX_POLARITY = {"P": "POSITIVE", "N": "NEGATIVE"}


def mention_name(token: Column) -> Column:
    """Event type named by a mention token: prefix, one polarity suffix and
    underscores removed."""
    name = F.regexp_replace(token, r"^<.*?EVENT_", "")
    name = F.regexp_replace(name, r"_[NPX]$", "")
    return F.regexp_replace(name, "_", " ")


def mentions(annotator: DataFrame) -> DataFrame:
    """One row per event mention: row_no, organization_name, position, token, event_type."""
    docs = annotator.where(F.col("annotated_text").isNotNull()).select(
        "row_no", "organization_name",
        F.regexp_extract_all(decode_escaped_markup(F.col("annotated_text")), F.lit(MENTION), F.lit(0))
        .alias("tokens"))
    exploded = docs.select("row_no", "organization_name", F.posexplode("tokens").alias("position", "token"))
    return exploded.withColumn("event_type", mention_name(F.col("token")))


def catalog_line(event_type: Column) -> Column:
    return F.concat(event_type, F.lit(", " + ", ".join(CATALOG_SLOTS)))


def first_seen_ranked(first: DataFrame) -> DataFrame:
    """Catalog rows from one row per event type with ``first``: struct<row_no, position>.

    The rank is the position in (row_no, position) order, computed per bucket
    of RANK_BUCKET_ROWS consecutive row numbers and shifted by the number of
    event types first seen in earlier buckets.  A bucket holds only the event
    types first seen in its rows, and the offsets come from one count per
    bucket, so no task sorts the whole catalog.  Positions within a row are
    distinct, so the order is total and the ranks do not depend on the
    partitioning.
    """
    row_no = F.col("first.row_no")
    bucketed = first.withColumn(
        "_bucket", F.when(row_no.isNull(), F.lit(NULL_BUCKET))
        .otherwise(F.floor(row_no / RANK_BUCKET_ROWS)).cast("long"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("_bucket").orderBy(row_no, F.col("first.position"))
    return bucketed.join(offsets, "_bucket").select(
        "event_type", row_no.alias("first_row_no"),
        (F.col("_offset") + F.row_number().over(within)).cast("int").alias("rank"),
        catalog_line(F.col("event_type")).alias("line"))


def first_seen_catalog(mention_rows: DataFrame) -> DataFrame:
    """Distinct event types ranked by first row and position of first mention."""
    first = mention_rows.groupBy("event_type").agg(
        F.min(F.struct("row_no", "position")).alias("first"))
    return first_seen_ranked(first)


def build_event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event type in raw annotator output, in first-seen order, as catalog lines."""
    ann = tables.annotator_results(spark, data_dir, ["row_no", "organization_name", "annotated_text"])
    return first_seen_catalog(mentions(ann))


def event_type_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per event type and polarity suffix, with rows and organizations."""
    ann = tables.annotator_results(spark, data_dir, ["row_no", "organization_name", "annotated_text"])
    m = mentions(ann)

    def ends(s):
        return F.count_if(F.col("token").endswith(s))

    return m.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_mentions"), ends("_P").alias("n_p"), ends("_N").alias("n_n"),
        ends("_X").alias("n_x"), F.count_distinct("row_no").alias("n_rows"),
        F.count_distinct("organization_name").alias("n_organizations"))


def vocabularies(vocab: DataFrame) -> Column:
    """One array of (vocab, entities in position order), as a scalar subquery."""
    per_vocab = vocab.groupBy("vocab").agg(
        F.array_sort(F.collect_list(F.struct("position", "entity"))).alias("e"))
    return per_vocab.select(F.collect_list(F.struct("vocab", F.col("e.entity").alias("entities")))).scalar()


def extend_event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank catalog line extended with each entity vocabulary, no repeats."""
    lines = tables.event_type_lines(spark, data_dir).where(~F.col("line").rlike(r"^(?U)\s*$"))
    vocabs = vocabularies(tables.entity_vocab(spark, data_dir))
    parts = F.filter(F.transform(F.split("line", ","), lambda p: unicode_trim(p)), lambda p: p != "")
    per_vocab = lines.select("catalog_file", "line_no", parts.alias("parts"),
                             F.inline(vocabs))
    items = F.array_distinct(F.concat("parts", "entities"))
    return per_vocab.select(
        "vocab", "catalog_file", "line_no", items[0].alias("event_type"), items.alias("items"),
        F.array_join(items, ", ").alias("extended_line"))


def event_name(tag: Column) -> tuple[Column, Column]:
    """Event type and polarity suffix (null without one) that an element's name holds."""
    bare = F.regexp_replace(tag, r"^(TRUEEVENT_|EVENT_)", "")
    suffix = F.regexp_extract(bare, r"_([NPX])$", 1)
    return F.regexp_replace(F.regexp_replace(bare, r"_[NPX]$", ""), "_", " "), F.when(suffix != "", suffix)


def annotator_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event element of whole-document annotator markup."""
    ann = tables.annotator_results(spark, data_dir, ["row_no", "annotated_text"])
    markup = repair_markup(decode_escaped_markup(F.col("annotated_text")), drop_rule_tags=False)
    parsed = spread(ann).select("row_no", markup_elements(EVENT_PREFIXES)(markup).alias("m"))
    parsed = parsed.where(F.col("m.status") == "ok")
    el = parsed.select("row_no", F.posexplode("m.elements").alias("pos", "e"))
    event_type, suffix = event_name(F.col("e.tag"))
    topics = F.array_sort(F.array_distinct(F.transform(
        F.filter(F.col("e.attrs"), lambda a: a["name"].startswith("prop_topic_")),
        lambda a: F.regexp_replace(a["name"], "prop_", ""))))
    return el.select(
        "row_no", (F.col("pos") + 1).cast("int").alias("element_no"),
        event_type.alias("event_type"), suffix.alias("suffix"),
        F.col("e.text").alias("text"), topics.alias("topics"))


def extract_annotations(annotator: DataFrame) -> DataFrame:
    """Extraction rows straight from annotator documents, with the sentence around each event.

    Rows that say the same of one company and date are kept once, the first in
    (row_no, element_no) order.  They are compared by a digest, so that the
    sentences need not be sorted.
    """
    markup = repair_markup(decode_escaped_markup(F.col("annotated_text")), drop_rule_tags=False)
    parsed = spread(annotator).withColumn("m", sentence_events(EVENT_PREFIXES)(markup)).where(F.col("m.status") == "ok")
    events = parsed.select("row_no", "organization_name", "article_date", "url", F.col("m.sentences").alias("sentences"),
                           F.posexplode("m.events").alias("pos", "e"))
    event_type, suffix = event_name(F.col("e.tag"))
    polarity = F.coalesce(*[F.when(suffix == s, F.lit(p)) for s, p in SUFFIX_POLARITY.items()])
    sentence = F.get("sentences", F.col("e.sentence_no"))
    rows = events.select(
        "row_no", (F.col("pos") + 1).cast("int").alias("element_no"),
        F.col("organization_name").alias("main_company"), "article_date", event_type.alias("event_type"),
        F.col("e.text").alias("extraction"), polarity.alias("polarity"), sentence["text"].alias("sentence"), "url",
        sentence["markup"].alias("annotated_sentence"))
    content = [c for c in rows.columns if c not in ("row_no", "element_no", "url")]
    place = F.struct("row_no", "element_no")
    kept = (rows.groupBy(F.sha2(F.to_json(F.struct(*content)), 256).alias("_content"))
            .agg(F.min_by(F.struct(*rows.columns), place).alias("r")))
    return kept.select("r.*")


def annotations_to_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extraction table that scoring reads, made from raw annotator output."""
    return extract_annotations(tables.annotator_results(
        spark, data_dir, ["row_no", "organization_name", "article_date", "url", "annotated_text"]))


def annotator_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotator documents whose markup is null or not well-formed."""
    ann = tables.annotator_results(spark, data_dir, ["row_no", "organization_name", "annotated_text"])
    markup = repair_markup(decode_escaped_markup(F.col("annotated_text")), drop_rule_tags=False)
    parsed = spread(ann).select("row_no", "organization_name",
                        markup_elements(EVENT_PREFIXES)(markup).alias("m"))
    return parsed.where(F.col("m.status") != "ok").select(
        "row_no", "organization_name", F.col("m.status").alias("reason"))


def catalog_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which profiles list each theme output name, and under which keys."""
    cat = tables.theme_catalog(spark, data_dir)
    per_name = cat.groupBy(unicode_trim(F.col("display_name")).alias("display_name")).agg(
        F.array_sort(F.collect_set("profile")).alias("profiles"),
        F.array_sort(F.collect_set("topic")).alias("topics"),
        F.bool_and("exported").alias("exported_everywhere"))
    return per_name.select("display_name", "profiles", "topics",
                           F.size("profiles").alias("n_profiles"), "exported_everywhere")


# Reference SQL (DuckDB dialect) for the catalog comparison; the test suite
# compares the Spark result with it.
CATALOG_DIFFERENCES_SQL = """
SELECT trim(display_name) AS display_name,
       list_sort(list_distinct(list(profile))) AS profiles,
       list_sort(list_distinct(list(topic))) AS topics,
       count(DISTINCT profile)::INTEGER AS n_profiles,
       bool_and(exported) AS exported_everywhere
FROM theme_catalog GROUP BY 1
"""
