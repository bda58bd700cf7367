"""Clustering of vectors around centroids, with zone maps along a Hilbert curve.

Vectors are sorted along a Hilbert curve, so that near ones come to stand
together, and stored in blocks with the smallest and largest value of every
component.  In each round a block's box rules out the centroids that cannot be
nearest to any vector inside; the rest are compared exactly.  Components are
whole numbers, so the result does not depend on the order of summing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thematica.session import materialize

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
SEED = 2
BLOCK_VECTORS = 256
CURVE_BITS = 2
# Larger components count as this, which keeps distances exact in double precision.
LARGEST = 1 << 22


def usable(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """vec_id and embedding of the rows with exactly ``components`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where((F.size("embedding") == components) & finite))


def whole_numbers(column: pa.Array, components: int, scale: int) -> np.ndarray:
    """Embeddings as whole numbers, floor(scale * x), one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components)
    return np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype(np.int32)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells along a Hilbert curve, as rows of bytes that sort in its order.

    ``cells`` has a row per point and a column per axis, each below 2**bits.
    """
    axes = cells.T.astype(np.int64)
    for level in (1 << np.arange(bits - 1, 0, -1)).tolist():
        below = level - 1
        for axis in axes:
            # Where the axis is in its upper half the curve is mirrored, else two axes swap.
            upper = (axis & level) > 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip = np.zeros_like(axes[0])
    for level in (1 << np.arange(bits - 1, 0, -1)).tolist():
        flip ^= np.where(axes[-1] & level, level - 1, 0)
    axes ^= flip
    planes = [(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def curve_blocks(kept: DataFrame, grid: np.ndarray, scale: int = SCALE) -> DataFrame:
    """The vectors in blocks along the curve: ids, vectors, and the box around them.

    ``grid`` holds the cell borders of every component.  Equal vectors are told
    apart by a hash of their ids, so many copies do not fall to one task.
    """
    components = grid.shape[1]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch.column(1), components, scale)
            cells = (vectors[None] > grid[:, None]).sum(axis=0)
            keys = hilbert_keys(cells, CURVE_BITS)
            yield pa.RecordBatch.from_arrays([batch.column(0), _binary(vectors), _binary(keys)],
                                             ["vec_id", "vector", "place"])

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                data = b"".join(part.column(1).to_pylist())
                vectors = np.frombuffer(data, np.int32).reshape(-1, components)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([data], pa.binary()),
                     _binary(vectors.min(axis=0, keepdims=True)), _binary(vectors.max(axis=0, keepdims=True))],
                    ["ids", "vectors", "low", "high"])

    order = ["place", F.xxhash64("vec_id"), "vec_id"]
    along = kept.mapInArrow(keyed, "vec_id long, vector binary, place binary")
    return (along.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "vector")
            .mapInArrow(blocked, "ids array<long>, vectors binary, low binary, high binary"))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some point of a box.

    The centroid nearest to the middle of the box rules out each one that is
    farther than it from every point, which shows at a corner of the box.
    """
    middle, half = (low + high) / 2, (high - low) / 2
    near = centroids[((centroids - middle) ** 2).sum(axis=1).argmin()]
    apart = centroids - near
    lead = (near ** 2).sum() - (centroids ** 2).sum(axis=1) + 2 * (apart @ middle + np.abs(apart) @ half)
    return np.flatnonzero(lead >= 0)


def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """ids, vectors, nearest centroid (the smaller number among equals) and squared distance of each block."""
    components = centroids.shape[1]
    for row in range(batch.num_rows):
        vectors, low, high = (np.frombuffer(batch.column(i)[row].as_py(), np.int32).astype(float) for i in (1, 2, 3))
        vectors = vectors.reshape(-1, components)
        numbers = candidates(low, high, centroids)
        near = centroids[numbers]
        squares = (vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ near.T + (near ** 2).sum(axis=1)
        best = squares.argmin(axis=1)
        yield batch.column(0)[row].values, vectors, numbers[best], squares[np.arange(len(best)), best].astype(np.int64)


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Vectors, summed distance and summed components of each cluster that has any."""
    clusters, components = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, components + 2), dtype=np.int64)
        for batch in batches:
            for _, vectors, nearest, distance in assign(batch, centroids):
                member = (nearest == np.arange(clusters)[:, None]).astype(float)
                totals[:, 2:] += (member @ vectors).astype(np.int64)
                totals[:, 0] += np.bincount(nearest, minlength=clusters)
                np.add.at(totals[:, 1], nearest, distance)
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "totals"])

    sums = (blocks.mapInArrow(add, "cluster long, totals array<long>").groupBy("cluster")
            .agg(*[F.sum(F.col("totals")[i]) for i in range(components + 2)]))
    return {row[0]: (row[1], row[2], list(row[3:])) for row in sums.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    components: int = COMPONENTS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Nearest centroid of every usable vector after ``rounds`` of moving the centroids.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all), centroid_sha256.  The
    vectors with the smallest hashes of their ids are the first centroids.
    Vectors of another length or with null or non-finite components are left
    out; components beyond 2**22 after scaling count as that.  A row without an
    id is assigned but starts no cluster before those with one; repeated rows
    count each.  No usable vector gives no rows.
    """
    kept = usable(vectors, components)
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(chance.asc_nulls_last(), "embedding").limit(clusters).select("embedding").toArrow()
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = whole_numbers(first.column(0).combine_chunks(), components, scale).astype(float)
    # The first centroids are a random sample, so their quantiles cut the components evenly.
    grid = np.quantile(centroids, np.arange(1, 1 << CURVE_BITS) / (1 << CURVE_BITS), axis=0)
    blocks = materialize(curve_blocks(kept, grid, scale), "vector-blocks")
    for _ in range(rounds):
        for cluster, (n, _, total) in cluster_sums(blocks, centroids).items():
            centroids[cluster] = [component // n for component in total]
    inertia = np.zeros(len(centroids), dtype=np.int64)
    for cluster, (_, distance, _) in cluster_sums(blocks, centroids).items():
        inertia[cluster] = distance
    digests = np.array([sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, nearest, distance in assign(batch, centroids):
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(nearest.astype(np.int32)), pa.array(distance), pa.array(inertia[nearest]),
                     pa.array(np.full(len(nearest), inertia.sum())), pa.array(digests[nearest])],
                    ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(label, "vec_id long, cluster int, distance long, cluster_inertia long, "
                                    "inertia long, centroid_sha256 string")
