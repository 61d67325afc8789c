"""Document quality by pairwise ranking.

A Bradley-Terry model gives each document a score such that the chance of one
document being preferred to another is the logistic function of the
difference of their scores. It is fitted on pairs of a good and a bad
labelled document. A quantile of the scores then parts good from bad.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmpforge.llm.common import text_slices, utf8

# Labelled documents that a fit uses at most, and opponents drawn for each of them.
TRAINING_ROWS = 20_000
OPPONENTS = 8
# Published scores are shifted so that the chosen quantile has this value.
ACCEPTED = 0.7

KINDS = ("blank", "line", "lower", "upper", "digit", "stop", "symbol", "other")
_BYTE_KIND = np.full(256, KINDS.index("symbol"), np.uint8)
for _kind, _bytes in {
    "blank": b" \t\r", "line": b"\n", "lower": bytes(range(97, 123)), "upper": bytes(range(65, 91)),
    "digit": b"0123456789", "stop": b".,;:'\"-", "other": bytes(range(128, 256)),
}.items():
    _BYTE_KIND[list(_bytes)] = KINDS.index(_kind)

_LETTERS = bytes(range(65, 256))

FEATURES = (*KINDS, "words", "word_length", "distinct_words", "commonest_word", "distinct_lines",
            "letterless_words", "inner_symbols", "repeated_triples")


def features(text: bytes) -> list[float]:
    """Shares of byte kinds, and how long, varied and clean the words and lines are."""
    kinds = np.bincount(_BYTE_KIND[np.frombuffer(text, np.uint8)], minlength=len(KINDS))
    words = text.split()
    n = max(len(words), 1)
    counts = Counter(words)
    lines = [x for x in text.split(b"\n") if x]
    clean = sum([c for w, c in counts.items() if w.rstrip(b".,;:").isalnum() or not w.isascii()])
    letterless = sum([c for w, c in counts.items() if len(w.translate(None, _LETTERS)) == len(w)])
    triples = len(set(zip(words, words[1:], words[2:])))
    return [*(kinds / max(len(text), 1)), np.log1p(len(words)), len(text) / n / 10, len(counts) / n,
            max(counts.values(), default=0) / n, len(set(lines)) / max(len(lines), 1),
            letterless / n, 1 - clean / n,
            1 - triples / max(len(words) - 2, 1)]


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features and the score that parts good from bad."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def expand(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -6, 6)
        return np.hstack([scaled, scaled ** 2 / 6])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.expand(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        shifted = self.raw(rows) - self.threshold + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def fit(rows: np.ndarray, good: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit a model on feature rows and their labels.

    With only one kind of label there are no pairs: every document then scores ``ACCEPTED``.
    """
    size = len(FEATURES)
    if not good.any() or good.all():
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(2 * size), 0.0)
    model = QualityModel(rows.mean(axis=0), rows.std(axis=0) + 1e-3, np.zeros(2 * size), 0.0)
    wide, draw = model.expand(rows), np.random.default_rng(seed)
    high, low = np.flatnonzero(good), np.flatnonzero(~good)
    winners = np.concatenate([np.repeat(high, OPPONENTS), draw.choice(high, OPPONENTS * len(low))])
    losers = np.concatenate([draw.choice(low, OPPONENTS * len(high)), np.repeat(low, OPPONENTS)])
    gap = wide[winners] - wide[losers]
    weights = np.zeros(2 * size)
    for _ in range(30):  # Newton's method
        lost = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        slope = gap.T @ lost / len(gap) - 1e-3 * weights
        bend = (gap * (lost * (1 - lost))[:, None]).T @ gap / len(gap) + 1e-3 * np.eye(2 * size)
        weights = weights + np.linalg.solve(bend, slope)
    # Of all quantiles, that with the fewest errors, an error on either label weighing the same.
    raw = wide @ weights
    cuts = np.quantile(raw, np.linspace(0, 1, 1001))
    missed = np.searchsorted(np.sort(raw[good]), cuts) / good.sum()
    passed = 1 - np.searchsorted(np.sort(raw[~good]), cuts) / (~good).sum()
    best = np.flatnonzero(np.isclose(missed + passed, (missed + passed).min()))
    return QualityModel(model.mean, model.spread, weights, float(cuts[[best[0], best[-1]]].mean()))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([features(t) for t in utf8(batch.column("text"))], float).reshape(-1, len(FEATURES))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality`` 1 or 0) marks.

    At most ``max_rows`` labels are used, those with the least hash of their
    id. Only their features come to the driver. Null labels are left out.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()), pa.array(list(_rows(batch)), pa.list_(pa.float64()))],
                ["quality", "features"])

    rows = marked.mapInArrow(run, "quality int, features array<double>").limit(2 * max_rows).collect()
    return fit(np.array([r.features for r in rows]).reshape(-1, len(FEATURES)),
               np.array([r.quality == 1 for r in rows], bool))


def with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; documents from ``ACCEPTED`` on count as good.

    A null text scores as an empty one. An input column named ``score`` is replaced.
    """
    columns = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(model.score(_rows(batch)))], [*columns, "score"])

    return docs.select(columns).mapInArrow(run, docs.select(columns).schema.add("score", "double"))
