"""Mixing the sources of a corpus to target weights by systematic sampling.

Every document of a source is wanted equally often: target words over words
there are.  Along a source's documents, ordered by size, the expected copies add
up; a document is taken once for every whole number that its stretch of that sum
crosses, after one random offset per source.

One long document more or less can move a small source far from its target.  So
the long ones are drawn first, and the expected copies of the others make up for
the words by which those miss their part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thematica.llm.numbering import number_rows
from thematica.llm.textblocks import blocks, find_words
from thematica.session import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 13
# Expected copies are whole numbers of 2**-24, so sums are exact for 10**11 documents.
STEP_BITS = 24
# Documents above this share of their source's target are drawn before the others.
LONG_SHARE = 0.01
BROADCAST_SOURCES = 100_000


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words of the text; none if it is null) of every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(batch.num_rows, dtype=np.int64)
            for block in blocks(batch.column(2)):
                sizes[block.first:block.first + len(block)] = np.bincount(find_words(block).text, minlength=len(block))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes)],
                                             ["doc_id", "source", "size"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return source.mapInArrow(count, "doc_id long, source string, size long")


def share_out(total: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Split ``total`` by weight; what exceeds a limit is shared among the others by weight."""
    shares = [0.0] * len(weights)
    open_shares = set(range(len(weights)))
    while open_shares:
        weight = sum(weights[i] for i in open_shares)
        full = {i for i in open_shares if total * weights[i] > limits[i] * weight}
        for i in full or open_shares:
            shares[i] = float(limits[i]) if full else total * weights[i] / weight
        total -= sum(limits[i] for i in full)
        open_shares = open_shares - full if full else set()
    return shares


def _copies(step: Column, seed: int) -> Column:
    """Whole numbers crossed by a document's stretch of the summed expected copies."""
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_no", "long"), F.lit(1 << STEP_BITS))
    reached = offset + F.col("place") * step
    return F.shiftright(reached + step, STEP_BITS) - F.shiftright(reached, STEP_BITS)


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES,
                share: float = 1.0, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Columns: doc_id, size, source_size and target (words of its source now and
    in the mix), copies.  Sources in code point order, null last, take
    ``weights`` in turn and together get ``share`` of all words; none gets more
    than ``most_copies`` times its own.  The driver plans on one row per source.
    A text without words adds none, however often it is taken.  Repeated rows
    are documents of their own.  The same rows and seed give the same mix.
    """
    sized = materialize(document_sizes(docs), "sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in sources]
    targets = share_out(share * sum(sizes), [weights[i % len(weights)] for i in range(len(sizes))],
                        [most_copies * size for size in sizes])
    bounded = F.broadcast if len(sources) <= BROADCAST_SOURCES else lambda df: df
    plan = docs.sparkSession.createDataFrame(
        [(i, name, size, target) for i, ((name, size), target) in enumerate(zip(sources, targets))],
        "source_no int, _source string, source_size long, target double")
    planned = (sized.join(bounded(plan), F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
               .withColumn("long", (F.col("size") > LONG_SHARE * F.col("target")).cast("int")))
    order = [F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    placed = number_rows(planned, ["source_no", "long"], order, "place")

    def step(wanted: Column, there: Column) -> Column:
        rate = F.greatest(F.least(F.coalesce(F.try_divide(wanted, there), F.lit(0)), F.lit(most_copies)), F.lit(0))
        return F.round(rate * (1 << STEP_BITS)).cast("long")

    is_long = F.col("long") == 1
    first = _copies(step(F.col("target"), F.col("source_size")), seed)
    rest = (placed.groupBy("source_no", "target")
            .agg(F.sum(F.when(is_long, F.col("size") * first).otherwise(0)).alias("drawn"),
                 F.sum(F.when(is_long, 0).otherwise(F.col("size"))).alias("others"))
            .select("source_no", step(F.col("target") - F.col("drawn"), F.col("others")).alias("step")))
    copies = F.when(is_long, first).otherwise(_copies(F.col("step"), seed))
    return (placed.join(bounded(rest), "source_no")
            .select("doc_id", "size", "source_size", "target", copies.alias("copies")))


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, all columns unchanged.

    Needs unique ids; rows without one are left out.
    """
    taken = plan.where("copies > 0").select(F.col("doc_id").alias("_taken"), "copies")
    joined = docs.join(taken, F.col("doc_id") == F.col("_taken"))
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return joined.withColumn("_copy", repeats).select(*[docs[c] for c in docs.columns])
