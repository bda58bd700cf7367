"""Prepares the documents table for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a table that is written
to the shared folder before the next stage reads it.  All but the last return
the columns of documents.

Stages accept empty tables, null and empty texts, repeated rows and further
columns, which they keep.  A null or empty text fails the quality rules, so it
goes with the first stage; of rows that repeat a doc_id the second keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.llm.decontamination import drop_contaminated
from thematica.llm.jaccard import keep_one_per_component
from thematica.llm.packing import pack
from thematica.llm.quality import keep_good_documents
from thematica.llm.queries import vocabulary_path
from thematica.llm.secrets import redact_secrets
from thematica.session import materialize
from thematica.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_component(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts and count the characters anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokenized documents, with their token ids, in training sequences."""
    return pack(docs, vocabulary_path(), with_ids=True)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
