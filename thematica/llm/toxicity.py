"""Scores texts for toxicity with a weighted lexicon.

Texts and terms are folded to one spelling (lower case, no accents, look-alike
letters of other scripts, digits written for letters), so one Aho-Corasick
automaton finds disguised terms too.  A term inside an exception phrase does
not count.  Summed weights are set against the length of the text and turned
into a probability by a small logistic model.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thematica.llm.training import is_held_out, sample_per_class

TRAINING_TEXTS_PER_CLASS = 10_000
LEAST_EVIDENCE = 3.0
THRESHOLD = 0.3

# Insults that count from the start; labelled texts add terms and set weights.
SEED_TERMS = {"idiot": 1.0, "idiots": 1.0, "imbecile": 1.0, "moron": 1.0, "morons": 1.0, "scumbag": 1.5,
              "bastard": 1.5, "stupid": 0.7, "dumbass": 1.5, "asshole": 2.0, "bitch": 2.0, "retard": 2.0}
# Harmless phrases that contain terms.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown",
              "sore loser", "clown car", "pond scum", "soap scum", "stupid question", "worthless stock")

# Letters of other scripts and signs that are read as the Latin letters under them.
LOOKALIKES = {"a": "аα@4", "b": "в8", "c": "с", "d": "ԁ", "e": "е€3", "h": "һн", "i": "іι1", "j": "ј", "k": "кκ",
              "l": "ʟ", "m": "м", "o": "оο0", "p": "рρ", "q": "ԛ", "s": "ѕ$5", "t": "тτ7", "u": "υ", "v": "ν",
              "w": "ԝ", "x": "хχ", "y": "уγ"}


def _folding() -> dict[int, str]:
    """One character for one character, so places in a text stay the same."""
    table = {}
    for code in (*range(0x41, 0x250), *range(0x370, 0x530), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)):
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if len(base) == 1 and base != chr(code):
            table[code] = base
    for read, signs in LOOKALIKES.items():
        for shown in signs:
            table[ord(shown)] = table[ord(shown.upper()[0])] = read
    # l, I and 1 stand for each other.
    table |= {code: "i" for code, base in table.items() if base == "l"} | {ord("l"): "i", ord("L"): "i"}
    return table


FOLDING = _folding()
WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    return text.translate(FOLDING)


@dataclass
class Lexicon:
    """Term weights (in folded spelling) and the logistic model on top."""

    weights: dict[str, float]
    model: tuple[float, float, float] = (-4.0, 1.0, 1.0)
    exceptions: tuple[str, ...] = EXCEPTIONS
    _terms: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_terms": None}

    def _automaton(self) -> ahocorasick.Automaton:
        if self._terms is None:
            self._terms = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._terms.add_word(term, (len(term), weight))
            for phrase in map(fold, self.exceptions):
                self._terms.add_word(phrase, (len(phrase), None))
            self._terms.make_automaton()
        return self._terms

    def measure(self, text: str) -> tuple[float, float]:
        """Summed weight of the terms in ``text``, plainly and per hundred words (both damped)."""
        folded = fold(text)
        hits, excused = [], []
        for last, (length, weight) in self._automaton().iter(folded) if self.weights else ():
            start, end = last - length + 1, last + 1
            if not folded[start - 1:start].isalpha() and not folded[end:end + 1].isalpha():
                (excused if weight is None else hits).append((start, end, weight))
        total = sum(weight for start, end, weight in hits
                    if not any(a <= start and end <= b for a, b, _ in excused))
        words = text.count(" ") + text.count("\n") + 1
        return float(np.log1p(total)), float(np.log1p(100 * total / max(words, 20)))

    def score(self, text: str) -> float:
        a, b, c = self.model
        plain, dense = self.measure(text)
        return float(1 / (1 + np.exp(-(a + b * plain + c * dense))))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> tuple[float, ...]:
    """Logistic regression by Newton steps; the first coefficient is the constant."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - labels) / len(x) + ridge * w)
    return tuple(w.tolist())


def fit_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn terms, weights and the logistic model from a bounded labelled sample.

    ``labels`` has doc_id and toxic; up to ``TRAINING_TEXTS_PER_CLASS`` texts
    of each class are used.  A term's weight is its log-odds between toxic and
    other texts; terms whose log-odds are not ``LEAST_EVIDENCE`` standard
    errors above zero are left out.  Without labels the seed terms remain.
    """
    seeds = {fold(term): weight for term, weight in SEED_TERMS.items()}
    chosen = sample_per_class(labels, "toxic", TRAINING_TEXTS_PER_CLASS).distinct()
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("string")) \
        .join(F.broadcast(chosen), "doc_id")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(word, toxic) for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                     for word in {None, *WORD.findall(fold(text.as_py()))}]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.int32())], ["word", "toxic"])

    sample = texts.select(F.col("toxic").cast("int"), "text")
    counts = (sample.mapInArrow(words, "word string, toxic int").groupBy("word")
              .agg(F.sum(F.col("toxic")).alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    totals = counts.where(F.col("word").isNull()).first()
    if totals is None or not totals["bad"] or not totals["good"]:
        return Lexicon(seeds)
    odds = F.log((F.col("bad") + 0.5) / (totals["bad"] - F.col("bad") + 0.5)) \
        - F.log((F.col("good") + 0.5) / (totals["good"] - F.col("good") + 0.5))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    learned = (counts.where(F.col("word").isNotNull() & (F.length("word") > 1))
               .select("word", odds.alias("weight"), (odds / error).alias("evidence"))
               .where(F.col("evidence") >= LEAST_EVIDENCE).collect())
    lexicon = Lexicon(seeds | {r["word"]: r["weight"] for r in learned})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([lexicon.measure(t.as_py()) for t in batch.column(1)]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             ["toxic", "plain", "dense"])

    rows = sample.mapInArrow(measured, "toxic int, plain double, dense double").toPandas()
    lexicon.model = fit_logistic(rows[["plain", "dense"]].to_numpy(), rows["toxic"].to_numpy())
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score at least 0.3) for every whole text.

    Null and empty texts score as a text without terms; repeated rows score alike.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([lexicon.score(t.as_py() or "") for t in batch.column(2)], dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores),
                 pa.array((scores >= THRESHOLD).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    source = docs.select(F.col("doc_id").cast("long"), is_held_out(F.col("doc_id")).alias("held_out"),
                         F.col("text").cast("string"))
    return source.mapInArrow(scored, "doc_id long, held_out boolean, score double, predicted int")
