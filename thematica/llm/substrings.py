"""Removes long byte strings that occurred earlier in the corpus.

A string of 100 bytes goes if it also starts earlier: in a document with a
smaller id or further up in the same one.  Sorting all suffixes of a corpus
takes many times its size on disk, so only sampled suffixes are sorted.  Every
100-byte window is represented by the place in it whose following bytes hash
lowest; neighbouring windows mostly share that place, and equal windows have it
at the same offset.  The windows of one place form a run.

Spark sorts the runs by the bytes at their place, spilling to disk as needed.
A run whose whole stretch of bytes occurred earlier is settled for all its
windows at once.  What remains is the first run of each different stretch that
shares its place's bytes with others: at the edges of repeated passages some of
its windows may still be repeated, and only these windows are compared singly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thematica.llm.textblocks import Block, blocks, mix, span_hashes
from thematica.session import materialize

WINDOW = 100
SAMPLE_BYTES = 48
_PLACES = WINDOW - SAMPLE_BYTES + 1
_PLACE_BITS = np.uint64(31)
_PLACE_MASK = np.uint64((1 << 31) - 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    table = padded.reshape(rows, width)
    from_left = np.minimum.accumulate(table, axis=1).ravel()
    from_right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(from_right[:last], from_left[width - 1:width - 1 + last])


def window_runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common place: (text, first window, last window, sample hash, stretch hash).

    Windows are numbered by their first byte in the block.
    """
    data, size = block.data, len(block.data)
    if size < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(size - SAMPLE_BYTES + 1)
    sample = span_hashes(data, at, at + SAMPLE_BYTES)
    place = sliding_minimum((sample >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64), _PLACES) & _PLACE_MASK
    place = place.astype(np.int64)
    window = np.arange(len(place))
    text = np.searchsorted(block.offsets, window, side="right") - 1
    inside = window + WINDOW <= block.offsets[text + 1]
    window, place, text = window[inside], place[inside], text[inside]
    if not len(window):
        return text, window, window, sample[:0], sample[:0]
    change = np.flatnonzero((place[1:] != place[:-1]) | (text[1:] != text[:-1]))
    first, last = window[np.append(0, change + 1)], window[np.append(change, len(window) - 1)]
    place, text = place[np.append(0, change + 1)], text[np.append(0, change + 1)]
    stretch = mix(span_hashes(data, first, last + WINDOW) + (place - first).astype(np.uint64))
    return text, first, last, sample[place], stretch


def _documents(docs: DataFrame) -> DataFrame:
    """doc_id, order (its place for null ids too), version (hash of the text) and text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(-(1 << 63))).alias("order"),
                       F.xxhash64(text).alias("version"), text.alias("text"))


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order, version = batch.column("order").to_numpy(), batch.column("version").to_numpy()
        for block in blocks(batch.column("text")):
            text, first, last, sample, stretch = window_runs(block)
            row = block.first + text
            yield pa.RecordBatch.from_arrays(
                [pa.array(order[row]), pa.array(version[row]), pa.array((first - block.offsets[text]).astype(np.int32)),
                 pa.array((last - first).astype(np.int32)), pa.array(sample.view(np.int64)),
                 pa.array(stretch.view(np.int64))],
                ["order", "version", "first", "more", "sample", "stretch"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of open runs with the hash of their bytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            runs = batch.column("open")[i].values
            first = runs.field("first").to_numpy()
            count = runs.field("more").to_numpy() + 1
            start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            text = batch.column("text").slice(i, 1)
            data = next(blocks(text)).data
            content = span_hashes(data, start, start + WINDOW)
            same = [pa.repeat(batch.column(name)[i], len(start)) for name in ("order", "version")]
            yield pa.RecordBatch.from_arrays([*same, pa.array(start.astype(np.int32)), pa.array(content.view(np.int64))],
                                             ["order", "version", "first", "content"])


def removed_bytes(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Mask of the bytes that the windows from ``first`` to ``last`` cover."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def _spans(column: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray]:
    if not column[i].is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    spans = column[i].values
    first = spans.field("first").to_numpy().astype(np.int64)
    return first, first + spans.field("more").to_numpy()


def mark_repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, text and repeated: for each document the windows that occurred earlier, as (first, more).

    Null texts count as empty.  Rows that repeat an id are judged alike, as
    one document.
    """
    source = _documents(docs)
    runs = source.select("order", "version", "text").mapInArrow(
        _all_runs, "order long, version long, first int, more int, sample long, stretch long")
    place = Window.partitionBy("sample")
    ranked = runs.select(
        "order", "version", "first", "more",
        F.rank().over(Window.partitionBy("sample", "stretch").orderBy("order", "version", "first")).alias("rank"),
        (F.min("stretch").over(place) != F.max("stretch").over(place)).alias("differs"))
    span = F.struct("first", "more")
    # The same text under the same id gives each run once only.
    marked = (ranked.where("rank > 1 or differs").groupBy("order", "version")
              .agg(F.collect_set(F.when(F.col("rank") > 1, span)).alias("repeated"),
                   F.collect_set(F.when(F.col("rank") == 1, span)).alias("open")))
    marked = materialize(marked, "repeated-runs")
    texts = source.join(marked, ["order", "version"], "left")
    windows = (texts.where(F.size("open") > 0).select("order", "version", "text", "open")
               .mapInArrow(_single_windows, "order long, version long, first int, content long"))
    earlier = Window.partitionBy("content").orderBy("order", "version", "first")
    later = (windows.withColumn("rank", F.rank().over(earlier)).where("rank > 1")
             .groupBy("order", "version")
             .agg(F.collect_set(F.struct("first", F.lit(0).alias("more"))).alias("single")))
    return texts.join(later, ["order", "version"], "left").select("doc_id", "text", "repeated", "single")


def repeated_string_report(docs: DataFrame) -> DataFrame:
    """What is left of every document without the strings that occurred earlier.

    Columns: doc_id, n_bytes, n_removed, n_spans (removed stretches) and
    kept_sha256 (digest of the bytes that stay, joined).
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (data, gone) in enumerate(_removals(batch)):
                starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(gone[:1].any())
                rows.append((batch.column(0)[i].as_py(), len(data), int(gone.sum()), int(starts),
                             sha256(data[~gone].tobytes()).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)),
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return mark_repeated_strings(docs).mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _removals(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of each text and the mask of those to remove."""
    for i in range(batch.num_rows):
        data = np.frombuffer(batch.column("text")[i].as_buffer(), np.uint8)
        first, last = map(np.concatenate, zip(_spans(batch.column("repeated"), i), _spans(batch.column("single"), i),
                                              strict=True))
        yield data, removed_bytes(len(data), first, last)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id and text without repeated strings; a character cut in two is dropped."""
    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [data[~gone].tobytes().decode(errors="ignore") for data, gone in _removals(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return mark_repeated_strings(docs).mapInArrow(cleaned, "doc_id long, text string")
