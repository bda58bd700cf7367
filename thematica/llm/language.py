"""Language identification with a convolutional network over bytes.

Filters of several widths run over fixed-length windows of a text's UTF-8
bytes; each filter keeps its strongest response in a window, and a softmax
layer turns the responses into language probabilities.  The network is small
enough to be trained in numpy on the driver and shipped to the tasks, which
classify all windows of every text and average their probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thematica.llm.textblocks import Block, blocks
from thematica.llm.training import is_held_out, sample_per_class

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 8
TRAINING_TEXTS_PER_LANGUAGE = 300
BATCH_WINDOWS = 2048
UNDETERMINED = "und"

# ASCII letters are read in lower case, digits and other ASCII bytes as spaces.
_SYMBOLS = np.arange(256, dtype=np.uint8)
_SYMBOLS[:128] = 32
_SYMBOLS[97:123] = np.arange(97, 123)
_SYMBOLS[65:91] = np.arange(97, 123)


def windows_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block's texts, short ones filled with spaces, and their text numbers."""
    lengths = np.diff(block.offsets)
    per_text = -(-lengths // WINDOW_BYTES)
    text = np.repeat(np.arange(len(block)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = block.offsets[text] + number * WINDOW_BYTES
    at = start[:, None] + np.arange(WINDOW_BYTES)
    inside = at < block.offsets[text + 1][:, None]
    symbols = _SYMBOLS[block.data]
    return np.where(inside, symbols[np.minimum(at, max(len(symbols) - 1, 0))], np.uint8(32)), text


@dataclass
class ByteNetwork:
    """``filters[j, b]`` is what byte ``b`` at place ``j`` adds to each filter's response."""

    languages: list[str]
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response of every filter at every place: (places, windows, filters)."""
        x = np.ascontiguousarray(windows.T)
        places = WINDOW_BYTES - len(self.filters) + 1
        total = self.filters[0][x[:places]]
        for j in range(1, len(self.filters)):
            total += self.filters[j][x[j:places + j]]
        return total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.responses(windows).max(axis=0), 0)
        return softmax(pooled @ self.weights + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str],
                  epochs: int = 12, batch: int = 128, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Train with Adam on cross-entropy, each language weighing the same."""
    random = np.random.default_rng(seed)
    width, count = max(FILTER_WIDTHS), len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
    used = np.repeat([[w > j for w in FILTER_WIDTHS] for j in range(width)], FILTERS_PER_WIDTH, axis=1)
    network = ByteNetwork(languages,
                          (random.normal(0, 0.3, (width, 256, count)) * used[:, None]).astype(np.float32),
                          random.normal(0, 0.1, (count, len(languages))).astype(np.float32),
                          np.zeros(len(languages), np.float32))
    parameters = [network.filters, network.weights, network.bias]
    first = [np.zeros_like(p) for p in parameters]
    second = [np.zeros_like(p) for p in parameters]
    balance = (1 / np.maximum(np.bincount(labels, minlength=len(languages)), 1)).astype(np.float32)
    balance *= len(labels) / len(languages)
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            x, y = windows[rows], labels[rows]
            response = network.responses(x)
            best = response.argmax(axis=0)
            pooled = np.maximum(np.take_along_axis(response, best[None], axis=0)[0], 0)
            error = softmax(pooled @ network.weights + network.bias)
            error[np.arange(len(y)), y] -= 1
            error *= balance[y][:, None] / len(y)
            back = (error @ network.weights.T) * (pooled > 0)
            filters = np.zeros_like(network.filters)
            unit = np.broadcast_to(np.arange(count), best.shape)
            for j in range(width):
                np.add.at(filters[j], (x[np.arange(len(y))[:, None], best + j], unit), back * used[j])
            step += 1
            for i, gradient in enumerate((filters, pooled.T @ error, error.sum(axis=0))):
                first[i] += 0.1 * (gradient - first[i])
                second[i] += 0.001 * (gradient * gradient - second[i])
                scale = np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8
                parameters[i] -= rate * first[i] / (1 - 0.9 ** step) / scale
    return network


def fit_language_network(docs: DataFrame) -> ByteNetwork | None:
    """Train on a bounded sample of labelled texts; None if no text has a label.

    ``docs`` has doc_id, text and lang.  The sample holds up to
    ``TRAINING_TEXTS_PER_LANGUAGE`` documents per language, with all windows
    of their texts.
    """
    def all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, found = batch.column(0).to_pylist(), []
            for block in blocks(batch.column(1)):
                windows, text = windows_of(block)
                found += [(labels[block.first + i], window.tobytes()) for i, window in zip(text, windows)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.binary())], ["lang", "bytes"])

    chosen = sample_per_class(docs.select(F.col("doc_id"), F.col("lang").cast("string")), "lang",
                              TRAINING_TEXTS_PER_LANGUAGE).select("doc_id").distinct()
    texts = (docs.where(F.col("lang").isNotNull()).join(F.broadcast(chosen), "doc_id")
             .select(F.col("lang").cast("string"), F.col("text").cast("string")))
    rows = texts.mapInArrow(all_windows, "lang string, bytes binary").toArrow().sort_by("lang")
    if not rows.num_rows:
        return None
    labels = rows.column("lang").combine_chunks().dictionary_encode()
    windows = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8).reshape(-1, WINDOW_BYTES)
    order = np.lexsort((*windows.T[:8], np.asarray(labels.indices)))
    return train_network(windows[order], np.asarray(labels.indices)[order], labels.dictionary.to_pylist())


def predict_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Predicted language and its mean probability for every whole text.

    Columns: doc_id, held_out, lang_pred, score.  A text without letters, an
    empty or a null one is ``und`` with score 0, as is every text if there is
    no network.  Repeated rows get the same answer.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = np.full(batch.num_rows, UNDETERMINED, dtype=object)
            score = np.zeros(batch.num_rows)
            lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in batch.column(2)], dtype=bool)
            for block in blocks(batch.column(2)) if network else ():
                windows, text = windows_of(block)
                total = np.zeros((len(block), len(network.languages)))
                for at in range(0, len(windows), BATCH_WINDOWS):
                    part = slice(at, at + BATCH_WINDOWS)
                    np.add.at(total, text[part], network.probabilities(windows[part]))
                total /= np.maximum(np.bincount(text, minlength=len(block)), 1)[:, None]
                rows = np.flatnonzero(lettered[block.first:block.first + len(block)])
                language[block.first + rows] = np.array(network.languages, dtype=object)[total[rows].argmax(axis=1)]
                score[block.first + rows] = total[rows].max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(language, pa.string()),
                 pa.array(np.clip(score, 0, 1))], ["doc_id", "held_out", "lang_pred", "score"])

    source = docs.select(F.col("doc_id").cast("long"), is_held_out(F.col("doc_id")).alias("held_out"),
                         F.col("text").cast("string"))
    return source.mapInArrow(predicted, "doc_id long, held_out boolean, lang_pred string, score double")
