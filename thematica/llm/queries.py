"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.llm.centroids import cluster_vectors
from thematica.llm.decontamination import benchmark_matches
from thematica.llm.importance import importance_sample
from thematica.llm.jaccard import near_duplicate_components
from thematica.llm.language import fit_language_network, predict_language
from thematica.llm.mixing import mixing_plan
from thematica.llm.packing import pack
from thematica.llm.personal import personal_data_report
from thematica.llm.quality import quality_report
from thematica.llm.secrets import secret_report
from thematica.llm.substrings import repeated_string_report
from thematica.llm.toxicity import fit_lexicon, score_toxicity
from thematica.llm.urls import UrlRule, judge_urls
from thematica.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

# Verdicts for hosts and their subdomains, by the start of the path.
URL_RULES = (UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"),
             UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, plain or inside encoded parts."""
    return secret_report(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    return predict_language(docs, fit_language_network(docs))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page by its address."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_toxicity(docs, fit_lexicon(docs, read_table(spark, data_dir, "labels")))


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every tokenized document in training sequences of 1024 tokens."""
    return pack(read_table(spark, data_dir, "documents"), vocabulary_path())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_report(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word shingles."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the words that give it away."""
    return personal_data_report(read_table(spark, data_dir, "documents"))


def repeated_strings_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long strings that occurred earlier."""
    return repeated_string_report(read_table(spark, data_dir, "documents"))


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, word for word or reworded."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centroid of every vector, with the tightness of its cluster."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return importance_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_mixed_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    plan = mixing_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
