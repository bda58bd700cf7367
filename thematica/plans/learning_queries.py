"""Learned enrichments: polarity of unlabelled extractions, themes of plain paragraphs.

Both train on distinct extraction rows and hold out rows whose record_no is
divisible by 5 for evaluation.  Trained models are saved under the shared
folder and their held-out quality is logged and saved next to them.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.functions.text import unicode_trim
from thematica.operators import scoring as sc
from thematica.operators.markup_rows import ROW_KEY, SIGNED_SCOPES, STATUS_OK, parsed_rows
from thematica.operators.phrases import word_line, word_runs
from thematica.session import materialize, scratch_path
from thematica.sources import tables

log = logging.getLogger(__name__)

POLAR = ("POSITIVE", "NEGATIVE")
HOLD_OUT_EVERY = 5
# Tagger rules: an n-gram implies a theme when it occurs with the theme in at
# least RULE_SUPPORT training rows and in at least RULE_PRECISION of its rows.
RULE_SUPPORT = 3
RULE_PRECISION = 0.6
MAX_NGRAM = 3


def _held_out() -> Column:
    return F.col("record_no") % HOLD_OUT_EVERY == 0


def _save_metric(spark: SparkSession, path: str, name: str, value: float) -> None:
    spark.createDataFrame([(name, float(value))], "metric string, value double") \
        .write.mode("overwrite").json(path + "/metrics")
    log.info("%s = %.4f (model saved in %s)", name, value, path)


def polarity_pipeline() -> Pipeline:
    """Binary word features of sentence and markup; L1-regularised logistic regression."""
    text = SQLTransformer(statement=(
        "SELECT *, concat_ws(' ', coalesce(sentence, ''), coalesce(annotated_sentence, '')) AS text "
        "FROM __THIS__"))
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^A-Za-z0-9_]+")
    features = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16, binary=True)
    model = LogisticRegression(maxIter=100, regParam=0.02, elasticNetParam=1.0)
    return Pipeline(stages=[text, tokens, features, model])


def polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict POSITIVE/NEGATIVE for extractions whose polarity is blank or other."""
    ext = tables.extractions(spark, data_dir, ROW_KEY + ["polarity", "sentence", "annotated_sentence"]).distinct()
    labelled = ext.where(F.col("polarity").isin(*POLAR)).withColumn(
        "label", (F.col("polarity") == "POSITIVE").cast("double"))
    model = polarity_pipeline().fit(labelled.where(~_held_out()))
    test = model.transform(labelled.where(_held_out()))
    accuracy = test.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    path = scratch_path(spark, "polarity-model")
    model.save(path)
    _save_metric(spark, path, "held_out_accuracy", accuracy or 0.0)
    unlabelled = ext.where(~F.coalesce(F.col("polarity").isin(*POLAR), F.lit(False)))
    scored = model.transform(unlabelled)
    prob = vector_to_array("probability")
    return scored.select(
        *ROW_KEY,
        F.when(F.col("prediction") == 1.0, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE")).alias("predicted_polarity"),
        F.array_max(prob).alias("probability"))


def with_terms(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``terms``, the distinct runs of up to MAX_NGRAM lower-cased words, in place of ``text``."""
    lines = docs.withColumn("line", word_line(F.coalesce(text, F.lit("")))).drop(text)
    return lines.withColumn("terms", word_runs(F.col("line"), MAX_NGRAM)).drop("line")


def tagger_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct well-formed extraction rows: record_no, n-grams of sentence, label set."""
    exported = sc.exported_topics(tables.theme_catalog(spark, data_dir), "signed")
    names = exported.select(F.map_from_entries(F.collect_set(F.struct("catalog_topic", "topic")))).scalar()
    rows = parsed_rows(tables.extractions(spark, data_dir), ["sentence"]).where(F.col("markup.status") == STATUS_OK)
    scoped = F.filter("hits", lambda h: h["scope"].isin(*SIGNED_SCOPES))
    found = rows.select(*ROW_KEY, "sentence", scoped["topic"].alias("found")).withColumn("names", names)
    labels = F.array_distinct(F.array_compact(F.transform("found", lambda t: F.try_element_at("names", t))))
    labelled = materialize(found.select(*ROW_KEY, "sentence", labels.alias("labels")).distinct(), "tagger-rows")
    return with_terms(labelled, "sentence").select(*ROW_KEY, "terms", "labels")


def learn_theme_rules(train: DataFrame) -> DataFrame:
    """(term, topic) rules with enough support and precision.

    Only terms with enough support for some topic are counted over all rows.
    """
    together = (train.where(F.size("labels") > 0).select("labels", F.explode("terms").alias("term"))
                .select("term", F.explode("labels").alias("topic"))
                .groupBy("term", "topic").agg(F.count(F.lit(1)).alias("n_both"))
                .where(F.col("n_both") >= RULE_SUPPORT))
    together = materialize(together, "supported-terms")
    per_term = (train.select(F.explode("terms").alias("term")).join(together.select("term").distinct(), "term")
                .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))
    rules = together.join(per_term, "term").where(F.col("n_both") / F.col("n_term") >= RULE_PRECISION)
    return rules.select("term", "topic")


def apply_theme_rules(docs: DataFrame, keys: list[str], rules: DataFrame) -> DataFrame:
    """keys + sorted predicted topics (possibly empty) for rows with a ``terms`` column."""
    matched = (docs.select(*keys, F.explode("terms").alias("term")).join(rules, "term")
               .groupBy(*keys).agg(F.array_sort(F.collect_set("topic")).alias("topics")))
    return docs.select(*keys).join(matched, keys, "left").select(
        *keys, F.coalesce("topics", F.array().cast("array<string>")).alias("topics"))


def theme_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every non-empty paragraph of the filing corpus with learned themes."""
    rows = tagger_training_rows(spark, data_dir)
    rules = learn_theme_rules(rows.where(~_held_out()))
    path = scratch_path(spark, "theme-rules")
    rules.write.parquet(path)
    rules = spark.read.parquet(path)
    test = rows.where(_held_out())
    predicted = apply_theme_rules(test, ROW_KEY, rules).join(test.select(*ROW_KEY, "labels"), ROW_KEY)
    counts = predicted.select(
        F.sum(F.size(F.array_intersect("topics", "labels"))).alias("tp"),
        F.sum(F.size(F.array_except("topics", "labels"))).alias("fp"),
        F.sum(F.size(F.array_except("labels", "topics"))).alias("fn")).first()
    denom = 2 * (counts["tp"] or 0) + (counts["fp"] or 0) + (counts["fn"] or 0)
    _save_metric(spark, path, "held_out_micro_f1", 2 * (counts["tp"] or 0) / denom if denom else 0.0)
    filings = tables.fund_corpus(spark, data_dir, ["url", "article_text"]).distinct()
    paragraphs = filings.select("url", F.posexplode(F.split(F.coalesce("article_text", F.lit("")), "\n"))
                                .alias("pos", "paragraph"))
    paragraphs = with_terms(paragraphs.where(unicode_trim(F.col("paragraph")) != "").select(
        "url", (F.col("pos") + 1).cast("int").alias("paragraph_no"), "paragraph"), "paragraph")
    return apply_theme_rules(paragraphs, ["url", "paragraph_no"], rules)
