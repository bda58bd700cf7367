"""Finds benchmark passages, also reworded ones, in documents.

Benchmark texts are cut into passages and weighted by TF-IDF with word
frequencies of the whole corpus.  Groups of passages get a latent space each,
with a dimension for every direction in which they differ, so no passage is
lost however many there are.  In these spaces every passage of every document
is compared with all benchmark passages.  Candidates count only if a long
common subsequence of words and the passage's telling words, in which its
answer lies, are there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thematica.llm.textblocks import Block, blocks, find_words, span_hashes

PASSAGE_WORDS = 64
STEP_WORDS = 32
GROUP_PASSAGES = 150
# So many of the commonest words, most of any text, are counted and projected by one matrix product.
COUNTED_WORDS = 256
ITEMS_AT_A_TIME = 2000
LEAST_COSINE = 0.2
# Of a copied passage, one of two overlapping document passages holds half the weight, whatever
# stands around it; a little less allows for rounding.
LEAST_HELD = 0.49
LEAST_COMMON = 0.6
# Items below the first length are words and phrases of any text; those below the second count only
# if they stand in a text word for word.
LEAST_WORDS = 5
LOOSE_WORDS = 13
ANSWER_WORDS = 5
LEAST_ANSWER = 0.6


@dataclass
class Passage:
    item_id: int
    words: np.ndarray


def cut_passages(batch: pa.RecordBatch) -> list[Passage]:
    """Passages of at most ``PASSAGE_WORDS`` words of the items (item_id, text)."""
    found = []
    for block in blocks(batch.column(1)):
        words = find_words(block)
        hashes = span_hashes(block.data, words.start, words.end, fold_case=True)
        edges = np.searchsorted(words.text, np.arange(len(block) + 1))
        for i in range(len(block)):
            own = hashes[edges[i]:edges[i + 1]]
            parts = -(-len(own) // PASSAGE_WORDS) if len(own) >= LEAST_WORDS else 0
            found += [Passage(batch.column(0)[block.first + i].as_py(), part)
                      for part in (np.array_split(own, parts) if parts else ())]
    return found


class Vocabulary:
    """The words of the benchmark, with their weights."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.weights = np.ones(len(hashes), dtype=np.float32)
        self.filter = np.zeros(1 << 20, dtype=bool)
        self.filter[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in ``hashes`` of known words, their numbers)"""
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        known = self.hashes[number] == hashes[maybe]
        return maybe[known], number[known]

    def weigh(self, docs: DataFrame) -> None:
        """Inverse document frequencies over all documents.

        Even a word of every document keeps some weight: a passage copied into
        many documents makes its own words common.
        """
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(len(self.hashes) + 1, dtype=np.int64)
            for batch in batches:
                seen[-1] += batch.num_rows
                for block in blocks(batch.column(0)):
                    words = find_words(block)
                    at, number = self.find(span_hashes(block.data, words.start, words.end, fold_case=True))
                    pairs = np.unique(words.text[at] * len(self.hashes) + number)
                    seen[:-1] += np.bincount(pairs % len(self.hashes), minlength=len(self.hashes))
            word = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(seen[word])], ["word", "docs"])

        counts = (docs.select(F.col("text").cast("string")).mapInArrow(counted, "word long, docs long")
                  .groupBy("word").agg(F.sum("docs").alias("docs")).toPandas())
        frequency = np.zeros(len(self.hashes) + 1)
        frequency[counts["word"]] = counts["docs"]
        total = max(frequency[-1], 1)
        self.weights = np.log1p((total + 1) / (frequency[:-1] + 0.5)).astype(np.float32)


class LatentGroup:
    """Some benchmark passages in the latent space that they span.

    ``numbers`` has the word numbers of each passage, ``first`` is the number of the first passage.
    """

    def __init__(self, first: int, numbers: list[np.ndarray], weights: np.ndarray):
        self.first = first
        words, column = np.unique(np.concatenate(numbers), return_inverse=True)
        row = np.repeat(np.arange(len(numbers)), [len(n) for n in numbers])
        matrix = np.zeros((len(numbers), len(words)), dtype=np.float32)
        np.add.at(matrix, (row, column), weights[words][column])
        basis = np.linalg.svd(matrix, full_matrices=False)[2]
        self.place = np.full(len(weights), -1, dtype=np.int32)
        by_frequency = np.argsort(weights[words], kind="stable")
        self.place[words[by_frequency]] = np.arange(len(words))
        self.projection = np.ascontiguousarray((basis * weights[words]).T[by_frequency])
        self.norms = np.array([max(np.sqrt((weights[n] ** 2).sum()), 1e-6) for n in numbers], dtype=np.float32)
        self.vectors = matrix @ basis.T / self.norms[:, None]

    def project(self, number: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
        """Sums of the projected words of each part; ``part`` ascends."""
        place = self.place[number]
        counted = min(COUNTED_WORDS, len(self.projection))
        common = np.flatnonzero((place >= 0) & (place < counted))
        counts = np.bincount(part[common] * counted + place[common], minlength=parts * counted)
        sums = counts.reshape(parts, counted).astype(np.float32) @ self.projection[:counted]
        rare = np.flatnonzero(place >= counted)
        if len(rare):
            own = part[rare]
            start = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            sums[own[start]] += np.add.reduceat(self.projection[place[rare]], start)
        return sums


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of the passage."""
    full = (1 << length) - 1
    state = full
    for word in words:
        if matched := masks.get(word, 0) & state:
            state = ((state + matched) | (state - matched)) & full
    return length - state.bit_count()


class PassageIndex:
    """Benchmark passages in latent space, with what the word checks need."""

    def __init__(self, passages: list[Passage], vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.item_ids = [p.item_id for p in passages]
        self.lengths = [len(p.words) for p in passages]
        self.exact = {i: p.words.tolist() for i, p in enumerate(passages) if len(p.words) < LOOSE_WORDS}
        numbers, self.masks, self.answers = [], [], []
        for p in passages:
            _, number = vocabulary.find(p.words)
            weights = vocabulary.weights[number]
            numbers.append(number)
            masks: dict[int, int] = {}
            for i, word in enumerate(p.words.tolist()):
                masks[word] = masks.get(word, 0) | 1 << i
            self.masks.append(masks)
            telling = np.unique(number[np.argsort(-weights, kind="stable")[:ANSWER_WORDS]])
            self.answers.append(set(vocabulary.hashes[telling].tolist()))
        self.groups = [LatentGroup(first, numbers[first:first + GROUP_PASSAGES], vocabulary.weights)
                       for first in range(0, len(numbers), GROUP_PASSAGES)]

    def search(self, block: Block) -> dict[tuple[int, int], tuple[float, float, int]]:
        """(text, item) -> (common share, cosine, first word) of the best match."""
        words = find_words(block)
        hashes = span_hashes(block.data, words.start, words.end, fold_case=True)
        edges = np.searchsorted(words.text, np.arange(len(block) + 1))
        at, number = self.vocabulary.find(hashes)
        found: dict[tuple[int, int], tuple[float, float, int]] = {}
        if not len(at):
            return found
        text = words.text[at]
        step = (at - edges[text]) // STEP_WORDS
        starts = np.append(True, (text[1:] != text[:-1]) | (step[1:] != step[:-1]))
        start, part = np.flatnonzero(starts), np.cumsum(starts) - 1
        text, step = text[start], step[start]
        norm = np.add.reduceat(self.vocabulary.weights[number] ** 2, start)
        # A passage is a step with the one after it.
        follows = np.flatnonzero((text[1:] == text[:-1]) & (step[1:] == step[:-1] + 1))
        norm[follows] += norm[follows + 1]
        length = np.sqrt(norm)
        for group in self.groups:
            vector = group.project(number, part, len(start))
            vector[follows] += vector[follows + 1]
            product = vector @ group.vectors.T
            near = product >= np.minimum(LEAST_COSINE * length[:, None], LEAST_HELD * group.norms)
            for row, column in np.argwhere(near):
                self._compare(found, hashes, edges, int(text[row]), int(step[row]), group.first + int(column),
                              float(min(product[row, column] / length[row], 1)))
        return found

    def _compare(self, found: dict[tuple[int, int], tuple[float, float, int]], hashes: np.ndarray, edges: np.ndarray,
                 i: int, step: int, passage: int, cosine: float) -> None:
        """Enter the passage in ``found`` if its words stand around this step of text ``i``."""
        first = max(int(edges[i] + (step - 1) * STEP_WORDS), int(edges[i]))
        region = hashes[first:min(int(edges[i] + (step + 3) * STEP_WORDS), int(edges[i + 1]))].tolist()
        if exact := self.exact.get(passage):
            if not any(region[at:at + len(exact)] == exact for at in range(len(region) - len(exact) + 1)):
                return
        answer = self.answers[passage]
        if len(answer.intersection(region)) < LEAST_ANSWER * len(answer):
            return
        share = common_subsequence(self.masks[passage], self.lengths[passage], region) / self.lengths[passage]
        if share >= LEAST_COMMON:
            match = (share, cosine, first - int(edges[i]))
            key = (i, self.item_ids[passage])
            found[key] = max(found.get(key, match), match)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, common_share, cosine, first_word) for each benchmark item in a document.

    ``benchmark`` has item_id and text and is searched in parts of about
    ``ITEMS_AT_A_TIME`` items.  Null or empty texts match nothing, nor do items
    of less than five words, which stand in clean texts as well; of repeated rows
    each is reported.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    parts = items.count() // ITEMS_AT_A_TIME + 1
    found = [_matches(texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part))
             for part in range(parts)]
    return reduce(DataFrame.unionByName, found)


def _matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    passages = [p for batch in items.toArrow().to_batches() for p in cut_passages(batch)]
    schema = "doc_id long, item_id long, common_share double, cosine double, first_word long"
    if not passages:
        return docs.sparkSession.createDataFrame([], schema)
    vocabulary = Vocabulary(np.unique(np.concatenate([p.words for p in passages])))
    vocabulary.weigh(docs)
    index = PassageIndex(passages, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(batch.column(0)[block.first + text].as_py(), item, share, cosine, first)
                    for block in blocks(batch.column(1))
                    for (text, item), (share, cosine, first) in shared.value.search(block).items()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)),
                                             ["doc_id", "item_id", "common_share", "cosine", "first_word"])

    return docs.mapInArrow(search, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""
    leaked = benchmark_matches(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"].cast("long") == leaked["_leaked"], "left_anti")
