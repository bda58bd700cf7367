"""Importance resampling of documents towards a target distribution.

Documents and target texts are compared by how often word runs fall into hashed
buckets.  A document's weight is its mean log ratio of target to corpus
frequency; random noise of the Gumbel distribution on top turns the highest
scores into a weighted sample without replacement.

Texts are handled as UTF-8 bytes: one translation lower-cases letters and turns
separators into spaces, a split gives the words, and a checksum seeded with that
of the words before it extends a run by one word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thematica.llm.numbering import number_rows

BUCKETS = 10_000
LEAST_WORDS = 20
SAMPLE_PERCENT = 10
SEED = 2024
PIECE_BYTES = 1 << 20


def _folded(byte: int) -> int:
    """Lower case for A-Z; digits, letters and the bytes of other scripts stay; the rest becomes a space."""
    char = chr(byte)
    if "A" <= char <= "Z":
        return ord(char.lower())
    return byte if "0" <= char <= "9" or "a" <= char <= "z" or byte >= 0x80 else ord(" ")


FOLD = bytes(map(_folded, range(256)))


def word_lists(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of about a megabyte of text."""
    folded = text.encode("utf-8", "replace").translate(FOLD)
    at = 0
    while at < len(folded):
        end = folded.find(b" ", at + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


def run_checksums(text: str, longest: int) -> Iterator[np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words joined by spaces, repeats included."""
    before: list[bytes] = []
    for words in word_lists(text):
        words = before + words
        sums = list(map(crc32, words))
        yield np.array(sums[len(before):], dtype=np.int64)
        for extra in range(1, longest):
            # A run's checksum continues from that of the same run without its last word.
            sums = [crc32(b" " + word, seed) for word, seed in zip(words[extra:], sums)]
            yield np.array(sums[max(0, len(before) - extra):], dtype=np.int64)
        before = words[max(0, len(words) - longest + 1):] if longest > 1 else []


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for sums in run_checksums(text.as_py() or "", longest):
                    found.update((sums % buckets).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                                         ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    per_task = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency, one run added to every bucket."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def noise(doc_id: int, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the id and the seed only."""
    uniform = (int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
    return math.floor(-1000 * math.log(-math.log(uniform)))


def importance_scores(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features (word runs), weight and score of every document."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                n_words = n_runs = total = 0
                for i, sums in enumerate(run_checksums(text, longest)):
                    n_words += len(sums) if i % longest == 0 else 0
                    n_runs += len(sums)
                    total += int(gains[sums % len(gains)].sum())
                weight = total // n_runs if n_runs else 0
                rows.append((doc_id, n_words, n_runs, weight,
                             None if doc_id is None else weight + noise(doc_id, seed)))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(judge, ", ".join(f"{n} long" for n in names))


def importance_sample(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = 1,
                      percent: int = SAMPLE_PERCENT, seed: int = SEED) -> DataFrame:
    """Every document with its score and, if drawn, its rank.

    ``percent`` of the documents with at least 20 words are drawn, rounded down:
    those with the highest scores, the smaller doc_id first among equals.  A
    null text has no words and weight 0.  A row without doc_id has no noise, so
    no score, and is never drawn.  Repeated rows score alike and take
    consecutive ranks.  ``target`` needs a text column only.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = importance_scores(docs, gains, longest, seed)
    eligible = (F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull()
    placed = number_rows(scored.withColumn("_left_out", F.when(eligible, 0).otherwise(1)), ["_left_out"],
                         [F.col("score").desc(), F.col("doc_id"), F.col("n_features"), F.col("weight")], "_place")
    drawn = placed.where("_left_out = 0").count() * percent // 100
    rank = F.when((F.col("_left_out") == 0) & (F.col("_place") < drawn), F.col("_place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
