"""Rule-based document quality, evaluated as a short-circuit cascade.

Each rule rejects documents by one measure of the whole text.  Rules differ
in cost and in how much they reject, so every task times them on its first
block of texts and then applies them in order of rejection per second, each
only to the documents that are still in.  The order changes the time taken,
never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thematica.llm.textblocks import (SEPARATORS, Block, Words, blocks, find_words, mix, span_hashes,
                                      take_texts, window_hashes)

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
WINDOW_WORDS = 8


def count_words(block: Block) -> np.ndarray:
    return np.bincount(find_words(block).text, minlength=len(block))


def word_characters(block: Block) -> np.ndarray:
    """Code points inside words."""
    return block.sums(~(SEPARATORS | CONTINUATION)[block.data])


def count_symbols(block: Block) -> np.ndarray:
    return block.sums(SYMBOLS[block.data])


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each line that holds a word."""
    breaks = np.flatnonzero(block.data == 0x0A)
    start = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    start = start[start < len(block.data)]
    text = np.searchsorted(block.offsets, start, side="right") - 1
    next_break = np.append(breaks, len(block.data))[np.searchsorted(breaks, start)]
    end = np.minimum(next_break, block.offsets[text + 1])
    worded = np.concatenate([[0], np.cumsum(~SEPARATORS[block.data])])
    full = worded[end] > worded[start]
    return text[full], span_hashes(block.data, start, end)[full]


def duplicate_lines(block: Block) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    text, line = _lines(block)
    distinct = np.unique(np.rec.fromarrays([text, line])) if len(text) else None
    found = np.bincount(text, minlength=len(block))
    return found - (np.bincount(distinct.f0, minlength=len(block)) if len(text) else 0)


def repeated_words(block: Block, words: Words | None = None) -> np.ndarray:
    """Words inside an eight-word window that occurs twice or more in its text."""
    words = words or find_words(block)
    window, first = window_hashes(span_hashes(block.data, words.start, words.end), words, WINDOW_WORDS)
    if not len(first):
        return np.zeros(len(block), dtype=np.int64)
    window = mix(window + words.text[first].astype(np.uint64))
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    starts = first[np.isin(window, twice)] if len(twice) else first[:0]
    repeated = np.zeros(len(words.start) + 1, dtype=np.int64)
    repeated[starts] += 1
    repeated[starts + WINDOW_WORDS] -= 1
    covered = np.cumsum(repeated[:-1]) > 0
    return np.bincount(words.text[covered], minlength=len(block))


@dataclass(frozen=True)
class Rule:
    """``breaks`` tells for each text of a block whether it breaks the rule."""

    name: str
    breaks: Callable[[Block], np.ndarray]


def too_short(block: Block) -> np.ndarray:
    return count_words(block) < 20


def repetitive(block: Block) -> np.ndarray:
    return 100 * repeated_words(block) > 30 * count_words(block)


def symbol_heavy(block: Block) -> np.ndarray:
    return 100 * count_symbols(block) > 10 * word_characters(block)


def repeats_lines(block: Block) -> np.ndarray:
    lines = np.bincount(_lines(block)[0], minlength=len(block))
    return 100 * duplicate_lines(block) > 50 * lines


def shouting(block: Block) -> np.ndarray:
    return block.sums(UPPER[block.data]) > block.sums(LOWER[block.data])


def odd_word_length(block: Block) -> np.ndarray:
    """Mean word length outside 2 to 20 characters."""
    n, characters = count_words(block), word_characters(block)
    return (characters < 2 * n) | (characters > 20 * n)


RULES = (Rule("too_short", too_short), Rule("repetitive", repetitive), Rule("symbol_heavy", symbol_heavy),
         Rule("repeats_lines", repeats_lines), Rule("shouting", shouting),
         Rule("odd_word_length", odd_word_length))


class Cascade:
    """Applies rules in the order that a first block of texts shows to be cheapest."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.ordered: list[Rule] | None = None

    def _order(self, sample: Block) -> None:
        gain = {}
        for rule in self.rules:
            began = time.perf_counter()
            rejected = rule.breaks(sample).mean()
            gain[rule.name] = rejected / (time.perf_counter() - began + 1e-9)
        self.ordered = sorted(self.rules, key=lambda rule: -gain[rule.name])

    def keeps(self, block: Block) -> np.ndarray:
        if self.ordered is None:
            self._order(block)
        kept = np.arange(len(block))
        for rule in self.ordered:
            if not len(kept):
                break
            passed = ~rule.breaks(block)
            kept = kept[passed]
            if not passed.all():
                block = take_texts(block, passed)
        return kept


def _keeps(cascade: Cascade, column: pa.Array) -> np.ndarray:
    mask = np.zeros(len(column), dtype=bool)
    for block in blocks(column):
        mask[block.first + cascade.keeps(block)] = True
    return mask


def keep_good_documents(docs: DataFrame, text_column: str = "text",
                        rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows whose text passes every rule, all columns unchanged.

    A null or empty text has no words and is rejected as too short; repeated
    rows are judged alike.
    """
    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_column))
            yield batch.filter(pa.array(_keeps(cascade, column)))

    return docs.mapInArrow(passing, docs.schema)


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts behind the rules and the verdict for every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too short or repetitive), kept (passes all
    rules).  A null text has no words.  Repeated rows are judged each.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            counts = np.zeros((5, batch.num_rows), dtype=np.int64)
            kept = np.zeros(batch.num_rows, dtype=bool)
            for block in blocks(batch.column(1)):
                words = find_words(block)
                counts[:, block.first:block.first + len(block)] = (
                    np.bincount(words.text, minlength=len(block)), word_characters(block),
                    count_symbols(block), duplicate_lines(block), repeated_words(block, words))
                kept[block.first + cascade.keeps(block)] = True
            failed = (counts[0] < 20) | (100 * counts[4] > 30 * counts[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts), pa.array(failed), pa.array(kept & ~failed)],
                ["doc_id", *names, "base_failed", "kept"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = f"doc_id long, {', '.join(f'{n} long' for n in names)}, base_failed boolean, kept boolean"
    return source.mapInArrow(report, schema)
