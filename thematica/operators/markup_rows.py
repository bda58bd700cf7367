"""Per-extraction markup operators: parse, match, topic hits.

A row of ``extractions`` carries the extraction text and the annotated
sentence it came from.  An event element *matches* the row when its text (tags
removed, entities decoded) equals the extraction exactly.  Topic attributes on
matching elements are the row's topic hits.

Everything after the parse is built from JVM array functions on the row, so
per-row results need no shuffle.  Delivered copies of a row (same
``report_file`` and ``record_no``) are identical in every column, so they are
removed at the end with a hash ``distinct`` over the narrow output columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thematica.functions.markup import (
    STATUS_MALFORMED, STATUS_NULL, STATUS_OK, markup_elements, repair_markup,
)
from thematica.session import spread

ROW_KEY = ["report_file", "record_no"]
TOPIC_ATTR = "prop_topic_"
SIGNED_SCOPES = ("sentence", "paragraph")


def with_markup(df: DataFrame, source: str = "annotated_sentence", out: str = "markup") -> DataFrame:
    """Add ``out``: struct<status, elements> for the repaired ``source`` markup."""
    return spread(df).withColumn(out, markup_elements()(repair_markup(F.col(source))))


def topic_name(attr_name: Column) -> Column:
    return F.regexp_replace(attr_name, "prop_", "")


def _topic_pairs(element: Column) -> Column:
    """Distinct (topic, scope) pairs carried by one element."""
    attrs = F.filter(element["attrs"], lambda a: F.contains(a["name"], F.lit(TOPIC_ATTR)))
    return F.array_distinct(F.transform(
        attrs, lambda a: F.struct(topic_name(a["name"]).alias("topic"), a["value"].alias("scope"))))


def matching_elements(markup: Column, extraction: Column) -> Column:
    return F.filter(markup["elements"], lambda e: e["text"] == extraction)


def topic_pairs(markup: Column, extraction: Column) -> Column:
    """The (topic, scope) pairs of all matching elements of a row, one after another."""
    pairs = F.flatten(F.transform(matching_elements(markup, extraction), _topic_pairs))
    return F.coalesce(pairs, F.array())


def topic_hits_array(pairs: Column) -> Column:
    """array<struct<topic, scope, n_elements>> from the ``topic_pairs`` of a row.

    ``pairs`` must be a column of its own: an expression would be computed
    again for each hit.
    """
    return F.transform(
        F.array_distinct(pairs),
        lambda p: F.struct(p["topic"].alias("topic"), p["scope"].alias("scope"),
                           F.size(F.filter(pairs, lambda q: q == p)).alias("n_elements")))


def topic_summary_array(hits: Column) -> Column:
    """Per distinct topic of a row: counts in every scope, in 'sentence' scope,
    and whether it is carried in a signed-profile scope."""
    topics = F.array_distinct(F.transform(hits, lambda h: h["topic"]))

    def summarize(t):
        of_topic = F.filter(hits, lambda h: h["topic"] == t)
        n_any = F.aggregate(of_topic, F.lit(0), lambda acc, h: acc + h["n_elements"])
        n_sentence = F.aggregate(F.filter(of_topic, lambda h: h["scope"] == "sentence"),
                                 F.lit(0), lambda acc, h: acc + h["n_elements"])
        signed = F.exists(of_topic, lambda h: h["scope"].isin(*SIGNED_SCOPES))
        return F.struct(t.alias("topic"), n_any.alias("n_any"),
                        n_sentence.alias("n_sentence"), signed.alias("in_signed_scope"))

    return F.transform(topics, summarize)


def parsed_rows(extractions: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` plus ``markup`` and ``hits`` for every delivered row."""
    cols = list(dict.fromkeys(ROW_KEY + keep + ["extraction", "annotated_sentence"]))
    df = with_markup(extractions.select(*cols)).withColumn("pairs", topic_pairs(F.col("markup"), F.col("extraction")))
    return df.withColumn("hits", topic_hits_array(F.col("pairs"))).drop("pairs")


def topic_hits(extractions: DataFrame) -> DataFrame:
    """One row per distinct extraction row, topic and scope, with n_elements."""
    rows = parsed_rows(extractions, [])
    exploded = rows.select(*ROW_KEY, F.explode("hits").alias("h"))
    out = exploded.select(*ROW_KEY, F.col("h.topic").alias("topic"),
                          F.col("h.scope").alias("scope"),
                          F.col("h.n_elements").cast("int").alias("n_elements"))
    return out.distinct()


def annotation_elements(extractions: DataFrame) -> DataFrame:
    """Every TRUEEVENT element of well-formed rows, in document order."""
    rows = with_markup(extractions.select(*ROW_KEY, "extraction", "annotated_sentence"))
    rows = rows.where(F.col("markup.status") == STATUS_OK)
    el = rows.select(*ROW_KEY, "extraction", F.posexplode("markup.elements").alias("pos", "e"))
    topic_attrs = F.array_sort(F.transform(
        F.filter(F.col("e.attrs"), lambda a: F.instr(a["name"], TOPIC_ATTR) > 0),
        lambda a: F.struct(topic_name(a["name"]).alias("topic"), a["value"].alias("scope"))))
    out = el.select(
        *ROW_KEY,
        (F.col("pos") + 1).cast("int").alias("element_no"),
        F.col("e.tag").alias("tag"),
        F.col("e.text").alias("text"),
        F.coalesce(F.col("e.text") == F.col("extraction"), F.lit(False)).alias("matches"),
        topic_attrs.alias("topic_attrs"),
        F.exists(F.col("e.attrs"), lambda a: a["name"] == "prop_negation_event").alias("negated"),
    )
    return out.distinct()


def markup_status(extractions: DataFrame, keep: list[str]) -> DataFrame:
    """Rows with ``status`` (ok / null_markup / not_well_formed) and ``n_matching``."""
    rows = with_markup(extractions.select(*list(dict.fromkeys(ROW_KEY + keep + ["extraction", "annotated_sentence"]))))
    return rows.select(
        *list(dict.fromkeys(ROW_KEY + keep + ["extraction"])),
        F.col("markup.status").alias("status"),
        F.size(matching_elements(F.col("markup"), F.col("extraction"))).alias("n_matching"),
        F.transform(F.col("markup.elements"), lambda e: e["text"]).alias("element_texts"),
    )


def quarantine_bad_markup(extractions: DataFrame) -> DataFrame:
    """Rows whose annotated sentence is null or not well-formed, with the reason."""
    status = markup_status(extractions, ["main_company"])
    bad = status.where(F.col("status") != STATUS_OK)
    return bad.select(*ROW_KEY, "main_company", F.col("status").alias("reason")).distinct()


def unmatched_extractions(extractions: DataFrame) -> DataFrame:
    """Well-formed rows with an extraction that no event element's text equals."""
    status = markup_status(extractions, [])
    out = status.where((F.col("status") == STATUS_OK) & F.col("extraction").isNotNull()
                       & (F.col("n_matching") == 0))
    return out.select(*ROW_KEY, "extraction", "element_texts").distinct()


__all__ = [
    "ROW_KEY", "STATUS_OK", "STATUS_NULL", "STATUS_MALFORMED", "with_markup", "parsed_rows",
    "topic_hits_array", "topic_summary_array", "topic_hits", "annotation_elements",
    "markup_status", "quarantine_bad_markup", "unmatched_extractions",
]
