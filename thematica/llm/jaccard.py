"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so pivots can divide the work.  Documents with
equal shingle sets are joined as one.  Min-hashes first bring linked documents
into common regions (the chance that a linked pair shares none is below one in
ten billion).  Each region is compared with its pivot; regions whose members
are then still in different components are joined completely: new pivots
divide them into Voronoi cells, the triangle inequality tells which boundary
documents belong to a neighbouring cell as well, and cells divide again until
they are small enough to compare every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thematica.llm.textblocks import Block, blocks, find_words, mix, span_hashes, window_hashes
from thematica.operators.components import connected_components
from thematica.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BANDS = 44
ROWS_PER_BAND = 4
REGION_SHINGLES = 2_000_000
CELL_MEMBERS = 24
_SLACK = 1e-9


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of all texts in turn, offsets by text).

    Words are compared without regard to the case of A-Z.  A text of fewer
    than five words has one shingle, all its words; one without words has none.
    """
    words = find_words(block)
    word = span_hashes(block.data, words.start, words.end, fold_case=True)
    shingle, first = window_hashes(word, words, SHINGLE_WORDS)
    text = words.text[first]
    count = np.bincount(words.text, minlength=len(block))
    for size in range(1, SHINGLE_WORDS):
        if (count == size).any():
            whole, first = window_hashes(word, words, size)
            whole_text = words.text[first]
            short = count[whole_text] == size
            shingle = np.append(shingle, mix(whole[short] + np.uint64(size)))
            text = np.append(text, whole_text[short])
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(shingle), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def set_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit number per non-empty set, equal for equal sets."""
    start = offsets[:-1][np.diff(offsets) > 0]
    if not len(start):
        return np.zeros(0, np.int64)
    total = np.add.reduceat(mix(shingles), start) + np.bitwise_xor.reduceat(shingles, start)
    return mix(total).view(np.int64)


def band_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A key per band for each non-empty set; a set pair of similarity s shares one with probability s**4."""
    start = offsets[:-1][np.diff(offsets) > 0]
    if not len(start):
        return np.zeros((0, BANDS), np.int64)
    random = np.random.default_rng(0)
    factors = random.integers(0, 1 << 31, BANDS * ROWS_PER_BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    terms = random.integers(0, 1 << 32, BANDS * ROWS_PER_BAND, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(start), BANDS), dtype=np.uint64)
    for i, (factor, term) in enumerate(zip(factors, terms, strict=True)):
        band = i // ROWS_PER_BAND
        keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(short * factor + term, start) + np.uint64(i))
    return keys.view(np.int64)


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, node (fingerprint of the set, null if empty) and band keys."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                shingles, offsets = shingle_sets(block)
                size = np.diff(offsets)
                node = np.zeros(len(block), dtype=np.int64)
                node[size > 0] = set_fingerprints(shingles, offsets)
                key_ends = np.concatenate([[0], np.cumsum((size > 0) * BANDS)]).astype(np.int32)
                keys = pa.ListArray.from_arrays(key_ends, band_keys(shingles, offsets).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(size.astype(np.int64)),
                     pa.array(node, mask=size == 0), keys], ["doc_id", "n_shingles", "node", "keys"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(signed, "doc_id long, n_shingles long, node long, keys array<long>")


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the nodes (node, doc_id), read anew from one document each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                shingles, offsets = shingle_sets(block)
                full = np.flatnonzero(np.diff(offsets) > 0)
                node = set_fingerprints(shingles, offsets)
                # A repeated doc_id may also bring another text.
                own = node == expected[block.first + full]
                data = [shingles[offsets[i]:offsets[i + 1]].tobytes() for i in full[own]]
                yield pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(data, pa.binary())],
                                                 ["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(nodes, "doc_id")
    return texts.select("node", "text").mapInArrow(read, "node long, shingles binary").dropDuplicates(["node"])


def _regions(keys: DataFrame) -> DataFrame:
    """(key, node, size, pivot, members) for keys that two or more nodes share; keys has (node, size, keys)."""
    rows = keys.select("node", "size", F.explode("keys").alias("key"))
    shared = (rows.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
              .where(F.col("members") > 1))
    return materialize(rows.join(shared, "key"), "regions")


def common(one: np.ndarray, others: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Size of the intersection of a sorted set with each of several non-empty sets."""
    at = np.minimum(np.searchsorted(one, others), len(one) - 1)
    return np.add.reduceat((one[at] == others).astype(np.int64), offsets[:-1])


def is_linked(shared: np.ndarray, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    return 100 * shared >= SIMILAR_PERCENT * (size + other_size - shared)


def _pivot_links(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between members and pivots of regions."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (column.to_pylist() for column in batch.columns[2:])
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i, (a, b) in enumerate(zip(left, right, strict=True)):
                if 100 * min(len(a), len(b)) >= SIMILAR_PERCENT * max(len(a), len(b)):
                    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                    keep[i] = is_linked(common(a, b, np.array([0, len(b)])), len(a), len(b))[0]
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    pairs = regions.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    joined = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
              .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a"))
    return joined.select("a", "b", "left", "right").mapInArrow(linked, "a long, b long")


def join_region(sets: list[np.ndarray], component: np.ndarray) -> list[tuple[int, int]]:
    """Linked pairs between different components of a region, by pivots and Voronoi cells."""
    size = np.array([len(s) for s in sets])
    farthest = 1 - SIMILAR_PERCENT / 100
    links: set[tuple[int, int]] = set()

    def shared_with(pivot: int, rows: np.ndarray) -> np.ndarray:
        offsets = np.concatenate([[0], np.cumsum(size[rows])])
        return common(sets[pivot], np.concatenate([sets[i] for i in rows]), offsets)

    def distance(pivot: int, rows: np.ndarray) -> np.ndarray:
        shared = shared_with(pivot, rows)
        return 1 - shared / (size[pivot] + size[rows] - shared)

    def join(rows: np.ndarray) -> None:
        if len(np.unique(component[rows])) < 2:
            return
        if len(rows) > CELL_MEMBERS:
            pivots = rows[np.linspace(0, len(rows) - 1, 4).astype(int)]
            distances = np.array([distance(p, rows) for p in pivots])
            # A link changes the distance to any pivot by `farthest` at most.
            cells = [rows[d <= distances.min(axis=0) + 2 * farthest + _SLACK] for d in distances]
            if max(map(len, cells)) <= 0.75 * len(rows):
                for cell in cells:
                    join(cell)
                return
        for i, row in enumerate(rows[:-1]):
            others = rows[i + 1:]
            others = others[(component[others] != component[row])
                            & (100 * np.minimum(size[others], size[row])
                               >= SIMILAR_PERCENT * np.maximum(size[others], size[row]))]
            if len(others):
                found = others[is_linked(shared_with(row, others), size[row], size[others])]
                links.update((int(row), int(other)) for other in found)

    join(np.arange(len(sets)))
    return sorted(links)


def _region_links(regions: DataFrame, sets: DataFrame, most: int) -> DataFrame:
    """Links of the members outside a region's main component.

    The main component is dealt out in chunks of about ``most`` shingles, each
    of which meets all members outside it.  If those hold more than ``most``
    shingles too, they are dealt out as well, and every two chunks meet that
    are not both of the main component: a member is repeated once per chunk.
    """
    def joined(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        sets_here = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        links = join_region(sets_here, table.column("component").to_numpy())
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": node[a], "b": node[b]})

    outer = F.ceil(F.col("outside") / most).cast("int")
    inner = (F.floor(F.col("inside") / most) + 1).cast("int")
    is_outside = F.col("component") != F.col("main")
    own = F.pmod(F.xxhash64("node"), F.when(is_outside, outer).otherwise(inner)).cast("int")
    few = F.when(is_outside, F.sequence(F.lit(0), inner - 1)).otherwise(F.array(own))
    # Chunks outside the main component come first in the numbering of pairs.
    number = F.when(is_outside, own).otherwise(outer + own)
    partners = F.sequence(F.lit(0), F.when(is_outside, outer + inner).otherwise(outer) - 1)
    pairs = F.transform(F.filter(partners, lambda x: x != number),
                        lambda x: F.least(x, number) * (outer + inner) + F.greatest(x, number))
    chunk = F.when(outer == 1, few).otherwise(pairs)
    rows = regions.select("key", "node", "component", F.explode(chunk).alias("chunk")).join(sets, "node")
    return rows.groupBy("key", "chunk").applyInArrow(joined, "a long, b long")


def _labelled(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Nodes with their component; a node without links is its own."""
    return (nodes.join(components, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _unsettled(regions: DataFrame, components: DataFrame) -> DataFrame:
    """Regions of three or more members that are not one component yet, equal ones once.

    Adds the component of each member and of the pivot (main), and how many
    shingles lie inside and outside the main component.
    """
    main = components.select(F.col("node").alias("pivot"), F.col("component").alias("main"))
    named = (_labelled(regions.where("members > 2"), components).join(main, "pivot", "left")
             .withColumn("main", F.coalesce("main", "pivot")))
    outside = F.when(F.col("component") != F.col("main"), F.col("size")).otherwise(0)
    members = F.struct(F.count("*"), F.bit_xor(F.xxhash64("node")), F.bit_xor(F.xxhash64("node", "size")))
    apart = (named.groupBy("key").agg(members.alias("same"), F.sum(outside).alias("outside"),
                                      F.sum(F.col("size") - outside).alias("inside"))
             .where("outside > 0").groupBy("same")
             .agg(F.min("key").alias("key"), F.first("outside").alias("outside"), F.first("inside").alias("inside")))
    return named.join(apart.drop("same"), "key")


def near_duplicate_components(docs: DataFrame, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Component of each document under links of Jaccard similarity 0.8 or more.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id reachable
    by links).  A null or empty text, or one without words, links to nothing.
    Repeated ids count as one document with several texts.  ``region_shingles``
    bounds what one task joins at a time.
    """
    signatures = materialize(_signatures(docs), "signatures")
    nodes = signatures.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"),
        F.first("keys").alias("keys"))
    regions = _regions(nodes)
    involved = nodes.select("node", "doc_id").join(regions.select("node").distinct(), "node")
    sets = materialize(_sets(docs, involved), "shingles")
    links = materialize(_pivot_links(regions, sets), "links")
    components = connected_components(links)
    open_regions = materialize(_unsettled(regions, components), "regions")
    links = materialize(_region_links(open_regions, sets, region_shingles), "links")
    if not links.isEmpty():
        components = connected_components(
            links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    labelled = _labelled(signatures.where("node is not null").select("doc_id", "n_shingles", "node"), components)
    lowest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = labelled.join(lowest, "component").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(signatures.where("node is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one_per_component(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates: of each component the smallest doc_id stays.

    All columns are kept.  Rows without a doc_id stay; of rows that repeat a
    doc_id one stays.
    """
    kept = (near_duplicate_components(docs).where("doc_id = component_id").select("doc_id").distinct()
            .withColumnRenamed("doc_id", "_kept"))
    named = docs.join(kept, docs["doc_id"].cast("long") == kept["_kept"], "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))
