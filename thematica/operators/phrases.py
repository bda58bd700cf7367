"""Recurring subjects of filing texts that the theme catalogs do not cover.

A subject shows as a phrase of two or three words that many organizations use
in texts of their own, whose words stand together far more often than chance
would have it, and which is not part of every filing's standard wording.
Phrases that hang on the same telling word are one subject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thematica.operators.components import connected_components
from thematica.operators.textgroups import paragraphs
from thematica.session import materialize

LONGEST_PHRASE = 3
LEAST_ORGANIZATIONS = 5
# Wording that more organizations than this share use, and words of more paragraphs, name no subject.
STANDARD_WORDING = 0.3
COMMON_WORD = 0.03
# Pointwise mutual information of a phrase's words, as a share of the most that it can be.
LEAST_COHESION = 0.5
# A word ties phrases together if one of them holds so much of its paragraphs.
TELLING_SHARE = 0.5


WORDS = r"[\p{L}\p{N}]+"


def text_words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)), F.lower)


def word_line(text: Column) -> Column:
    """The text's words in lower case, joined by single spaces."""
    return F.lower(F.array_join(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)), " "))


def runs_of(line: Column, n: Column) -> Column:
    """Every run of ``n`` consecutive words of a ``word_line``, overlapping ones too.

    One pattern finds them all; cutting them out of an array one by one takes
    about ten times as long.  It looks ahead over a run and then passes its
    first word, so it is not tried within words.
    """
    further = F.concat(F.lit("(?: [^ ]++){"), (n - 1).cast("string"), F.lit("}"))
    return F.regexp_extract_all(line, F.concat(F.lit("(?=([^ ]++"), further, F.lit("))[^ ]++")), F.lit(1))


def word_runs(line: Column, longest: int) -> Column:
    """Distinct runs of one to ``longest`` words of a ``word_line``."""
    return F.array_distinct(F.concat(*[runs_of(line, F.lit(n)) for n in range(1, longest + 1)]))


def own_paragraphs(corpus: DataFrame) -> DataFrame:
    """(organization_name, line) of every distinct paragraph; a shared one counts for one organization only."""
    lines = corpus.select("organization_name", F.explode(paragraphs(F.col("article_text"))).alias("paragraph"))
    return (lines.groupBy("paragraph").agg(F.min("organization_name").alias("organization_name"))
            .select("organization_name", word_line(F.col("paragraph")).alias("line")))


def phrase_counts(texts: DataFrame, least_organizations: int) -> DataFrame:
    """(phrase, n_words, n_organizations, n_paragraphs) of word runs that enough organizations use."""
    runs = texts.select("organization_name", F.explode(word_runs(F.col("line"), LONGEST_PHRASE)).alias("phrase"))
    return (runs.groupBy("phrase", "organization_name").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("phrase").agg(F.count(F.lit(1)).alias("n_organizations"), F.sum("n").alias("n_paragraphs"))
            .where(F.col("n_organizations") >= least_organizations)
            .withColumn("n_words", F.size(F.split("phrase", " "))))


def covered_by(phrase: Column, themes: Column) -> Column:
    """Whether the phrase holds all words of a theme, or a theme all words of the phrase, plurals alike."""
    def plain(words: Column) -> Column:
        return F.transform(words, lambda w: F.regexp_replace(w, "s$", ""))

    own = plain(F.split(phrase, " "))
    return F.exists(F.transform(themes, plain), lambda t: (F.size(F.array_except(t, own)) == 0)
                    | (F.size(F.array_except(own, t)) == 0))


def new_themes(corpus: DataFrame, catalog: DataFrame, least_organizations: int = LEAST_ORGANIZATIONS) -> DataFrame:
    """theme, phrases, n_organizations, n_paragraphs and cohesion of each subject outside the catalogs.

    ``theme`` is the subject's phrase with the most organizations; the numbers
    are that phrase's.
    """
    texts = materialize(own_paragraphs(corpus), "paragraphs")
    totals = texts.agg(F.count(F.lit(1)), F.count_distinct("organization_name")).first()
    counts = materialize(phrase_counts(texts, least_organizations), "phrases")
    share = F.col("n_paragraphs") / F.lit(max(totals[0], 1))
    words = counts.where("n_words = 1").select(F.col("phrase").alias("word"), share.alias("word_share"))
    themes = catalog.select(text_words(F.col("display_name")).alias("t")).where(F.size("t") > 0)
    known = themes.select(F.collect_set("t")).scalar()
    phrases = counts.where((F.col("n_words") > 1) & (F.col("n_organizations") <= STANDARD_WORDING * totals[1]))
    by_word = phrases.withColumn("share", share).select("*", F.posexplode(F.split("phrase", " ")).alias("at", "word")) \
        .join(words, "word")
    at_edge = (F.col("at") == 0) | (F.col("at") == F.col("n_words") - 1)
    chance = F.sum(F.log("word_share"))
    rated = by_word.groupBy("phrase", "n_words", "n_organizations", "n_paragraphs", "share").agg(
        chance.alias("chance"), F.max(F.when(at_edge, F.col("word_share")).otherwise(0)).alias("edge"),
        F.collect_list(F.when(F.col("share") >= TELLING_SHARE * F.col("word_share"), F.col("word"))).alias("telling"))
    cohesion = (F.log("share") - F.col("chance")) / (-F.log("share") * (F.col("n_words") - 1))
    found = materialize(rated.withColumn("cohesion", cohesion).withColumn("known", known).where(
        (F.col("edge") <= COMMON_WORD) & (F.col("cohesion") >= LEAST_COHESION) & (F.size("telling") > 0)
        & ~covered_by(F.col("phrase"), F.col("known"))).drop("known"), "themes")
    # Phrases are joined through the telling words of any of them.
    held = found.select(F.xxhash64("phrase").alias("a"), F.explode(F.split("phrase", " ")).alias("word"))
    telling = found.select(F.explode("telling").alias("word")).distinct()
    links = held.join(telling, "word").select("a", F.xxhash64(F.lit("word"), "word").alias("b"))
    groups = connected_components(links)
    rank = F.struct("n_organizations", "n_paragraphs", "n_words", "phrase")
    grouped = found.withColumn("node", F.xxhash64("phrase")).join(groups, "node", "left").groupBy(
        F.coalesce("component", "node").alias("subject")).agg(
        F.max_by(F.struct("phrase", "n_organizations", "n_paragraphs", "cohesion"), rank).alias("best"),
        F.array_sort(F.collect_set("phrase")).alias("phrases"))
    return grouped.select(F.col("best.phrase").alias("theme"), "phrases", "best.n_organizations", "best.n_paragraphs",
                          "best.cohesion")
