"""Best-fit packing of tokenized documents into training sequences.

Packing depends on piece lengths only.  The driver therefore plans on the
histogram of lengths (at most one entry per length), looking for one, two or
three lengths that exactly fill what a piece leaves free, and Spark deals the
pieces out to the planned places.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thematica.session import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# Split pattern of the byte-level vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_ADJOINING_SPACES = re.compile(r"\s\s")

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "task int, place_in_task long")


class Tokenizer:
    """Byte-level BPE read from a vocabulary file of the ``tokenizers`` library.

    The vocabulary's added tokens, such as the end of a text, are single tokens
    also where they stand in a text.
    """

    def __init__(self, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as f:
            content = json.load(f)
        vocabulary = content["model"]["vocab"]
        self._added = {token["content"]: token["id"] for token in content["added_tokens"]}
        byte_of = _printable_bytes()
        ranks = {bytes(byte_of[c] for c in token): number for token, number in vocabulary.items()
                 if all(c in byte_of for c in token) and token not in self._added}
        name = os.path.basename(vocabulary_path)
        self._exact = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self._added)
        # The lookahead only matters where white-space characters adjoin, and is slow.
        self._fast = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN.replace(r"|\s+(?!\S)", ""),
                                       mergeable_ranks=ranks, special_tokens=self._added)

    def encode(self, text: str) -> np.ndarray:
        bpe = self._exact if _ADJOINING_SPACES.search(text) else self._fast
        if any(token in text for token in self._added):
            return np.asarray(bpe.encode(text, allowed_special="all"), dtype="<u4")
        return np.asarray(bpe.encode_ordinary(text), dtype="<u4")


def _printable_bytes() -> dict[str, int]:
    """The characters by which the vocabulary file writes the 256 byte values."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be short."""
    head = length % capacity or capacity
    return [(0, min(head, length)), *((at, capacity) for at in range(head, length, capacity))]


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``.

    A null text counts as empty; every document ends with its end token, so
    an empty one has one token.  ``task`` and ``place_in_task`` number the
    pieces of each length within the task that made them.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(vocabulary_path)
        task = TaskContext.get().partitionId()
        counts = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT))
                for piece, (start, length) in enumerate(cut(len(tokens), capacity)):
                    own = tokens[start:start + length]
                    rows.append((doc_id, piece, start, length, crc32(own.tobytes()), task, counts[length]))
                    counts[length] += 1
                    if with_ids:
                        ids.append(own.astype(np.int32))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place_in_task"]
            if with_ids:
                arrays.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(pieces, schema)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Choose which lengths share a sequence: (lengths, how many such sequences).

    From the longest length down, one, two or three available lengths whose
    sum is exactly the free space are taken as often as their counts allow.
    What no exact sum completes is packed by best fit: the longest piece that
    still fits, until none does.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...]) -> bool:
        uses = {x: lengths.count(x) for x in lengths}
        times = min(int(left[x]) // n for x, n in uses.items())
        if times:
            for x, n in uses.items():
                left[x] -= times * n
            plan.append((lengths, times))
        return times > 0

    def complete(length: int) -> None:
        gap = capacity - length
        if not gap:
            take((length,))
            return
        take((length, gap))
        for a in _present(left, gap - 1)[::-1]:
            if not left[length]:
                return
            if 2 * a >= gap and left[a] and left[gap - a]:
                take((length, int(a), int(gap - a)))
        for a in _present(left, gap - 2)[::-1]:
            if not left[length] or 3 * a < gap:
                return
            seconds = _present(left, min(int(a), gap - int(a) - 1))
            for b in seconds[left[gap - a - seconds] > 0][::-1]:
                if not left[length] or not left[a] or 2 * b < gap - a:
                    break
                take((length, int(a), int(b), int(gap - a - b)))

    for length in range(capacity, 0, -1):
        if left[length]:
            complete(length)
    for length in range(capacity, 0, -1):
        while left[length]:
            chosen, gap = [length], capacity - length
            left_now = left.copy()
            left_now[length] -= 1
            while gap and len(fitting := _present(left_now, gap)):
                chosen.append(int(fitting[-1]))
                left_now[fitting[-1]] -= 1
                gap -= int(fitting[-1])
            take(tuple(chosen))
    return plan


def _present(left: np.ndarray, most: int) -> np.ndarray:
    """Lengths from 1 to ``most`` of which pieces are left, ascending."""
    return np.flatnonzero(left[1:most + 1] > 0) + 1 if most > 0 else np.zeros(0, np.int64)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each row of a written table of pieces its sequence and offset.

    Pieces of one length are interchangeable.  Their running number is the
    number within their task plus the counts of earlier tasks, so no task
    orders all pieces of a frequent length.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs: dict[int, list[tuple[int, int, int]]] = {}
    filled = dict.fromkeys(histogram, 0)
    sequence = 0
    for lengths, times in plan_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((filled[length], sequence, offset))
            filled[length] += times
            offset += length
        sequence += times
    tables = {length: np.asarray(r, dtype=np.int64).T for length, r in runs.items()}

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")
                             .rowsBetween(Window.unboundedPreceding, -1))
    starts = per_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("earlier"))
    numbered = (pieces.join(starts, ["length", "task"])
                .withColumn("number", F.col("earlier") + F.col("place_in_task"))
                .drop("task", "place_in_task", "earlier"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            sequence_id, offset = np.empty_like(number), np.empty_like(number)
            for x in np.unique(length):
                own = np.flatnonzero(length == x)
                first, sequences, offsets = tables[int(x)]
                run = np.searchsorted(first, number[own], side="right") - 1
                sequence_id[own] = sequences[run] + number[own] - first[run]
                offset[own] = offsets[run]
            keep = [n for n in batch.schema.names if n != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in keep), pa.array(sequence_id), pa.array(offset)],
                [*keep, "sequence_id", "offset"])

    kept = numbered.drop("number").schema
    return numbered.mapInArrow(places, kept.add("sequence_id", "long").add("offset", "long"))


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS,
         with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their place: ``sequence_id`` and ``offset``.

    Repeated documents are packed as often as they occur; an empty table gives
    an empty result.  With ``with_ids`` each piece carries its token ids.
    """
    pieces = materialize(token_pieces(docs, vocabulary_path, capacity, with_ids), "pieces")
    placed = place_pieces(pieces, capacity)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return placed.select(*columns, *(["ids"] if with_ids else []))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per training sequence with its token ids, from pieces that carry theirs."""
    return (placed.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
            .select("sequence_id", F.flatten(F.col("pieces.ids")).alias("ids")))
