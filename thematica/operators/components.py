"""Connected components of large graphs held as edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thematica.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b) but the smallest of its component.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest neighbour.  Paths shrink by a constant factor at least, so
    the rounds grow with the logarithm of the graph; the loop ends when a
    round changes nothing.  Neighbours are reduced to a minimum before they
    are shuffled, so a node with very many edges is no hot spot.
    """
    current = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    current = materialize(current.where(F.col("node") != F.col("component")).distinct(), "edges")
    state = None
    while state != (state := _fingerprint(current)):
        both = current.unionByName(current.select(F.col("component").alias("node"),
                                                  F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        large = (both.join(lowest, "node").where(F.col("component") > F.col("node"))
                 .select(F.col("component").alias("node"), F.least("low", "node").alias("component")).distinct())
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        joined = large.join(lowest, "node")
        small = (joined.where(F.col("component") != F.col("low"))
                 .select(F.col("component").alias("node"), F.col("low").alias("component"))
                 .unionByName(lowest.select("node", F.col("low").alias("component"))).distinct())
        current = materialize(small, "edges")
    return current


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
    return row[0], row[1]
