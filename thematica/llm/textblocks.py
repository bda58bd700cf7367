"""Numpy views of Arrow text columns: word positions, word hashes and shingles.

Tasks receive texts in Arrow batches.  The helpers here look at the UTF-8
bytes of many texts at once, in blocks of bounded size, so a task's memory
does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
LONG_SPAN = 1000

# Odd multiplier of the polynomial hash, its inverse modulo 2**64, and the
# multipliers of the final bit mixing.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = _FOLDED if fold_case else np.arange(256, dtype=np.uint8)
    return mix(codes.astype(np.uint64) + np.uint64(1))


_EXACT, _CASELESS = _byte_values(False), _byte_values(True)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        step = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, _BASE_INVERSE, dtype=np.uint64)
        step[0] = back[0] = 1
        _powers, _inverses = np.cumprod(step), np.cumprod(back)
    return _powers, _inverses


@dataclass
class Block:
    """The bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        total = np.zeros(len(per_byte) + 1, dtype=np.int64)
        np.cumsum(per_byte, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Words:
    """Words of a block in order: byte span and number of their text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def text_array(column: pa.Array) -> pa.Array:
    """The column as plain strings, null texts read as empty."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``block_bytes``; a longer text is a block of its own."""
    texts = text_array(column)
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(block: Block) -> Words:
    """Maximal runs of bytes other than space and the controls 0x09-0x0D, within one text each."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = ~SEPARATORS[block.data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text boundary between two word bytes ends one word and starts another.
    cuts = block.offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = True
    ends[cuts] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(start, end, np.searchsorted(block.offsets, start, side="right") - 1)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes give equal hashes in every block and process."""
    powers, inverses = _power_tables(len(data) + 1)
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_CASELESS if fold_case else _EXACT)[data] * powers[:len(data)], out=prefix[1:])
    hashes = mix((prefix[end] - prefix[start]) * inverses[start])
    # Modulo 2**64 some longer texts hash alike whatever the multiplier, so those are digested one by one.
    for i in np.flatnonzero(end - start >= LONG_SPAN):
        span = data[start[i]:end[i]]
        digest = blake2b((_FOLDED[span] if fold_case else span).tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest)
    return hashes


def window_hashes(word_hash: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the number of their first word."""
    n = len(word_hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    combined = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        combined = combined * np.uint64(_BASE) + word_hash[i:i + n]
    return mix(combined[first]), first


def take_texts(block: Block, chosen: np.ndarray) -> Block:
    """A block of the chosen texts only."""
    length = np.diff(block.offsets)
    offsets = np.concatenate([[0], np.cumsum(length[chosen])])
    return Block(0, block.data[np.repeat(chosen, length)], offsets)
