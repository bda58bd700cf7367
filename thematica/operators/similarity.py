"""Nearest companies by theme exposure (cosine similarity).

Exact top-k needs every pair's similarity, but never every pair as a row.
Companies are split into blocks of bounded size; each task takes two blocks,
multiplies their unit-vector matrices with numpy and keeps only its k best
neighbours per company.  The union of those candidates holds the exact top k,
which a ranked window (with a per-task group limit ahead of the shuffle)
selects.  Block size bounds per-task memory; the number of blocks grows with
the data.

The approximate variant assigns companies to buckets by random-hyperplane
signatures (SimHash) and compares companies only within a bucket, for
several independent signatures; large buckets are split into sub-blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from thematica.session import materialize

PAIR_SCHEMA = StructType([
    StructField("main_company", StringType()),
    StructField("neighbor", StringType()),
    StructField("similarity", DoubleType()),
])
DEFAULT_BLOCK = 2000
# SimHash tables and target bucket size of the approximate search.  Every bit of
# a signature parts up to a quarter of the near pairs, so large buckets keep them
# together, and from FEW_BITS on the tables grow as the pairs that share one fall.
DEFAULT_TABLES = 16
BUCKET_COMPANIES = 2 * DEFAULT_BLOCK
FEW_BITS = 4
SIMILARITY_DIGITS = 12


def unit_vectors(weights: DataFrame, key: str = "main_company") -> DataFrame:
    """(key, topics array, values array) normalised to unit length; zero vectors dropped."""
    nonzero = weights.where(F.col("weight") != 0)
    norms = nonzero.groupBy(key).agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"),
        F.array_sort(F.collect_list(F.struct("topic", "weight"))).alias("_v"))
    return norms.select(
        key,
        F.transform("_v", lambda e: e["topic"]).alias("topics"),
        F.transform("_v", lambda e: e["weight"] / F.col("_norm")).alias("values"))


def _matrix(frame: pd.DataFrame, index: dict) -> np.ndarray:
    m = np.zeros((len(frame), len(index)))
    for row, (topics, values) in enumerate(zip(frame["topics"], frame["values"])):
        m[row, [index[t] for t in topics]] = values
    return m


def _best(names_a, names_b, sims: np.ndarray, k: int, same: bool) -> list[tuple]:
    """The k best positive similarities of each row, ties by name."""
    sims = np.round(sims, SIMILARITY_DIGITS)
    if same:
        np.fill_diagonal(sims, 0)
    least = np.partition(sims, -k, axis=1)[:, -k] if sims.shape[1] > k else np.zeros(len(sims))
    row, column = np.nonzero((sims >= least[:, None]) & (sims > 0))
    name_order = np.argsort(np.argsort(np.array(names_b, dtype=object)))
    order = np.lexsort((name_order[column], -sims[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return [(names_a[i], names_b[j], float(sims[i, j])) for i, j in zip(row[kept], column[kept])]


def _pair_topk(k: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        left = frame[frame["side"] == "L"].reset_index(drop=True)
        right = frame[frame["side"] == "R"].reset_index(drop=True)
        diagonal = bool(frame["lo"].iloc[0] == frame["hi"].iloc[0])
        if diagonal:
            right = left
        if left.empty or right.empty:
            return pd.DataFrame(columns=["main_company", "neighbor", "similarity"])
        topics = sorted({t for ts in frame["topics"] for t in ts})
        index = {t: i for i, t in enumerate(topics)}
        a, b = _matrix(left, index), _matrix(right, index)
        sims = a @ b.T
        names_a, names_b = list(left["main_company"]), list(right["main_company"])
        rows = _best(names_a, names_b, sims, k, diagonal)
        if not diagonal:
            rows += _best(names_b, names_a, sims.T, k, False)
        return pd.DataFrame(rows, columns=["main_company", "neighbor", "similarity"])
    return run


def _top_per_company(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("main_company").orderBy(F.col("similarity").desc(), F.col("neighbor").asc())
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _block_pairs(vectors: DataFrame, group: list[str], n_blocks) -> DataFrame:
    """Emit each company once per partner block within its group: pair key
    (group..., lo, hi) and side L (block lo) or R (block hi)."""
    last = F.lit(n_blocks - 1) if isinstance(n_blocks, int) else (n_blocks - 1).cast("int")
    partners = F.sequence(F.lit(0), last)
    exploded = vectors.withColumn("partner", F.explode(partners))
    lo = F.least("block", "partner")
    hi = F.greatest("block", "partner")
    side = F.when(F.col("block") == lo, F.lit("L")).otherwise(F.lit("R"))
    return exploded.select(*group, lo.alias("lo"), hi.alias("hi"), side.alias("side"),
                           "main_company", "topics", "values")


def exact_top_k(weights: DataFrame, k: int = 5, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Exact k most cosine-similar companies (similarity > 0) per company."""
    vectors = materialize(unit_vectors(weights), "exposures")
    n = vectors.count()
    n_blocks = max(1, math.ceil(n / block_size))
    vectors = vectors.withColumn("block", F.pmod(F.xxhash64("main_company"), F.lit(n_blocks)).cast("int"))
    pairs = _block_pairs(vectors, [], n_blocks)
    candidates = pairs.groupBy("lo", "hi").applyInPandas(_pair_topk(k), PAIR_SCHEMA)
    return _top_per_company(candidates, k)


def _pseudo_normal(topic, table, bit: int):
    """A fixed pseudo-random weight in [-1, 1] per topic, signature table and bit."""
    h = F.xxhash64(topic, table, F.lit(bit))
    return (F.pmod(h, F.lit(2_000_001)).cast("double") / 1_000_000.0) - 1.0


def _projection_step(bit: int):
    def step(acc, e):
        return acc + e["v"] * _pseudo_normal(e["t"], F.col("table"), bit)
    return step


def approx_top_k(weights: DataFrame, k: int = 5, tables: int = DEFAULT_TABLES,
                 block_size: int = DEFAULT_BLOCK, bucket_companies: int = BUCKET_COMPANIES) -> DataFrame:
    """Approximate top k: compare only companies sharing a SimHash bucket in
    at least one of ``tables`` signatures.

    Signatures get enough random-hyperplane bits for buckets of about
    ``bucket_companies`` companies; a larger bucket is compared in blocks.
    With fewer than twice as many companies there is one bucket and the result
    is exact.
    """
    vectors = materialize(unit_vectors(weights), "exposures")
    n = vectors.count()
    bits = max(0, int(math.floor(math.log2(max(n, 1) / bucket_companies))))
    tables = math.ceil(tables * (4 / 3) ** max(0, bits - FEW_BITS)) if bits else 1
    tagged = vectors.withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))))
    entries = F.arrays_zip(F.col("topics").alias("t"), F.col("values").alias("v"))
    signature = F.lit(0)
    for b in range(bits):
        dot = F.aggregate(entries, F.lit(0.0), _projection_step(b))
        signature = signature + F.when(dot > 0, F.lit(1 << b)).otherwise(F.lit(0))
    tagged = tagged.withColumn("bucket", signature)
    sizes = tagged.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("_size"))
    tagged = tagged.join(sizes, ["table", "bucket"]).withColumn(
        "_blocks", F.greatest(F.lit(1), F.ceil(F.col("_size") / block_size)).cast("int"))
    tagged = tagged.withColumn("block", F.pmod(F.xxhash64("main_company"), F.col("_blocks")).cast("int"))
    pairs = _block_pairs(tagged, ["table", "bucket"], F.col("_blocks"))
    candidates = pairs.groupBy("table", "bucket", "lo", "hi").applyInPandas(_pair_topk(k), PAIR_SCHEMA)
    return _top_per_company(candidates.distinct(), k)
