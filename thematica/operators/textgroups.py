"""Shared and near-copied filing texts across the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thematica.functions.shingles import shingle_signature
from thematica.functions.text import unicode_trim
from thematica.operators.components import connected_components
from thematica.session import materialize, spread

SHINGLE_WORDS = 5
# MinHash banding: BANDS bands of ROWS_PER_BAND hashes.  A pair at Jaccard 0.8
# shares a band with probability 1 - (1 - 0.8**5)**15 > 0.997; at 0.5, 0.38.
BANDS = 15
ROWS_PER_BAND = 5


def text_components(corpus: DataFrame) -> DataFrame:
    """Organizations linked by identical (trimmed) filing texts, grouped into
    connected components: organization_name, group_id (smallest name), group_size.

    Every organization of a text is linked to the text's smallest one.
    """
    texts = (corpus.where(F.col("article_text").isNotNull())
             .select("organization_name", F.sha2(unicode_trim(F.col("article_text")), 256).alias("text_key"))
             .distinct())
    first = (texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("_n"), F.min("organization_name").alias("b"))
             .where(F.col("_n") >= 2).drop("_n"))
    edges = materialize(texts.join(first, "text_key").select(F.col("organization_name").alias("a"), "b"), "text-edges")
    components = connected_components(edges).withColumnRenamed("node", "organization_name")
    labels = (edges.select(F.col("a").alias("organization_name")).distinct()
              .join(components, "organization_name", "left")
              .select("organization_name", F.coalesce("component", "organization_name").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "organization_name", F.col("label").alias("group_id"), "group_size")


def near_duplicates(corpus: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct filings (url_a < url_b) whose shingle sets have Jaccard
    similarity >= threshold, with the exact similarity.

    Filings with identical shingle sets are collapsed to one fingerprint
    first; MinHash banding proposes candidate fingerprint pairs, whose exact
    Jaccard index is then computed from the hash sets.
    """
    signature = shingle_signature(SHINGLE_WORDS, BANDS, ROWS_PER_BAND)
    filings = spread(corpus.select("url", "article_text").distinct()).select(
        "url", signature(F.col("article_text")).alias("sig"))
    filings = filings.where(F.size("sig.hashes") > 0).select(
        "url", F.col("sig.hashes").alias("hashes"), F.col("sig.band_keys").alias("band_keys"),
        F.sha2(F.array_join(F.col("sig.hashes").cast("array<string>"), ","), 256).alias("fp"))
    filings = materialize(filings, "shingles")
    prints = filings.select("fp", "hashes", "band_keys").dropDuplicates(["fp"])
    bands = prints.select("fp", F.posexplode("band_keys").alias("band", "key"))
    cand = (bands.alias("x").join(bands.alias("y"), ["band", "key"])
            .where(F.col("x.fp") < F.col("y.fp"))
            .select(F.col("x.fp").alias("fa"), F.col("y.fp").alias("fb")).distinct())
    ha = prints.select(F.col("fp").alias("fa"), F.col("hashes").alias("ha"))
    hb = prints.select(F.col("fp").alias("fb"), F.col("hashes").alias("hb"))
    scored = cand.join(ha, "fa").join(hb, "fb").select(
        "fa", "fb", (F.size(F.array_intersect("ha", "hb")) / F.size(F.array_union("ha", "hb")))
        .alias("similarity")).where(F.col("similarity") >= threshold)
    urls = filings.select("fp", "url")
    across = (scored.join(urls.select(F.col("fp").alias("fa"), F.col("url").alias("ua")), "fa")
              .join(urls.select(F.col("fp").alias("fb"), F.col("url").alias("ub")), "fb")
              .select("ua", "ub", "similarity"))
    within = (urls.alias("x").join(urls.alias("y"), "fp").where(F.col("x.url") != F.col("y.url"))
              .select(F.col("x.url").alias("ua"), F.col("y.url").alias("ub"), F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return pairs.select(F.least("ua", "ub").alias("url_a"), F.greatest("ua", "ub").alias("url_b"),
                        "similarity").distinct()


def paragraphs(text: Column) -> Column:
    """Distinct non-empty lines of a text in order, white space around them removed."""
    lines = F.transform(F.split(text, "\n"), unicode_trim)
    return F.array_distinct(F.filter(lines, lambda p: p != ""))


def previous_filings(filings: DataFrame) -> DataFrame:
    """url and prev_url: each filing with the one before it by its organization, in (article_date, url) order.

    Filings are put in order month by month; the first of a month follows the
    last of the month before, so an organization with very many filings is
    spread over tasks.
    """
    keyed = filings.select("organization_name", "article_date", "url", F.substring("article_date", 1, 7).alias("month"))
    months = keyed.groupBy("organization_name", "month").agg(F.max(F.struct("article_date", "url"))["url"].alias("last"))
    by_month = Window.partitionBy("organization_name").orderBy("month")
    months = months.select("organization_name", "month", F.lag("last").over(by_month).alias("before"))
    in_month = Window.partitionBy("organization_name", "month").orderBy("article_date", "url")
    return (keyed.withColumn("within", F.lag("url").over(in_month)).join(months, ["organization_name", "month"])
            .select("url", F.coalesce("within", "before").alias("prev_url")).where(F.col("prev_url").isNotNull()))


def text_changes(corpus: DataFrame) -> DataFrame:
    """Paragraphs that each filing added and dropped since the organization's previous one."""
    filings = corpus.where(F.col("article_date").isNotNull() & F.col("article_text").isNotNull()).dropDuplicates(["url"])
    texts = filings.select("organization_name", "article_date", "url", paragraphs(F.col("article_text")).alias("now"))
    earlier = texts.select(F.col("url").alias("prev_url"), F.col("now").alias("before"))
    pairs = texts.join(previous_filings(filings), "url").join(earlier, "prev_url")
    return pairs.select(
        "organization_name", "article_date", "url", "prev_url", F.array_except("now", "before").alias("added"),
        F.array_except("before", "now").alias("removed"),
        F.size(F.array_intersect("now", "before")).cast("long").alias("n_kept"))
