"""Word shingles and MinHash band keys of filing texts.

Per filing: words are maximal runs of Unicode letters and digits, lower-cased;
shingles are runs of ``width`` consecutive words; each shingle is hashed to
64 bits.  The MinHash signature applies ``bands * rows`` random affine maps
(mod 2**64) to the hash set with numpy and keeps each minimum; each band of
``rows`` minima is hashed into one key.  Filings sharing a band key are
candidate near-duplicates.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

# Shingles of a text that are hashed at once.
HASH_BLOCK = 1 << 13
WORD = re.compile(r"[^\W_]+")
SIGNATURE_TYPE = StructType([
    StructField("hashes", ArrayType(LongType())),
    StructField("band_keys", ArrayType(LongType())),
])


def shingle_hash_set(text: str | None, width: int) -> np.ndarray:
    if text is None:
        return np.empty(0, dtype=np.uint64)
    words = [w.lower() for w in WORD.findall(text)]
    if len(words) < width:
        return np.empty(0, dtype=np.uint64)
    n = len(words) - width + 1
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(" ".join(words[i:i + width])) for i in range(n)), np.uint64, n))


def _affine_maps(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64)
    return a, b


def band_keys(hashes: np.ndarray, bands: int, rows: int, seed: int = 17) -> list[int]:
    if hashes.size == 0:
        return []
    a, b = _affine_maps(bands * rows, seed)
    mins = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(0, hashes.size, HASH_BLOCK):
            np.minimum(mins, (hashes[None, i:i + HASH_BLOCK] * a[:, None] + b[:, None]).min(axis=1), out=mins)
    keys = []
    for j in range(bands):
        digest = xxhash.xxh64_intdigest(mins[j * rows:(j + 1) * rows].tobytes())
        keys.append(digest - (1 << 64) if digest >= 1 << 63 else digest)
    return keys


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(x) for x in arrays], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *arrays]))


def signatures(texts: pa.Array, width: int, bands: int, rows: int) -> pa.Array:
    """struct<hashes, band_keys> of each text, held as plain 64-bit numbers throughout."""
    hashes, keys = [], []
    for text in texts:
        found = shingle_hash_set(text.as_py(), width)
        hashes.append(found.view(np.int64))
        keys.append(np.array(band_keys(found, bands, rows), dtype=np.int64))
    return pa.StructArray.from_arrays([_lists(hashes), _lists(keys)], ["hashes", "band_keys"])


def shingle_signature(width: int, bands: int, rows: int):
    """Vectorized UDF: text -> struct<hashes (signed 64-bit), band_keys>."""

    @arrow_udf(SIGNATURE_TYPE)
    def _signature(texts: pa.Array) -> pa.Array:
        return signatures(texts, width, bands, rows)

    # Spark would otherwise hash again for the filter on the result.
    return _signature.asNondeterministic()
