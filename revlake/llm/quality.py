"""Text quality as a ranking learnt from pairs (Bradley and Terry 1952).

Documents meet in pairs of a better and a worse one.  The chance that one wins
is the logistic function of the difference of their scores, and a score is a
weighted sum of features of the text alone.  A quantile of the scores parts
what to keep from what to reject.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.labelled import SAMPLE, labelled_sample

PAIRS = 100_000
# Scores run from 0 to 1; documents at the threshold get this one.
THRESHOLD = 0.3

LETTERS = bytes(b for b in range(256) if chr(b).isascii() and chr(b).isalpha()) + bytes(range(128, 256))
DIGITS, SPACES = b"0123456789", b" \t\n\r\x0b\x0c"
SENTENCE = b".,;:'\"-()?"
ODD = bytes(b for b in range(33, 127) if b not in LETTERS + DIGITS + SENTENCE)


def features(text: bytes | None) -> list[float]:
    """Measures of a UTF-8 text: size, word shapes, repetition, kinds of characters."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * 16
    size, count = len(text), len(words)
    of = lambda kind: (size - len(text.translate(None, kind))) / size
    counts = Counter(words)
    common = counts.most_common(3)
    repeats = sum(map(bytes.__eq__, words[1:], words[:-1])) / count
    upper = sum(map(bytes.isupper, words)) / count
    lines = text.split(b"\n")
    distinct = len(counts) / count
    # Any text repeats more words the longer it is; this compares with its like.
    fresh = math.log1p(len(counts)) / math.log1p(count)
    odd = of(ODD)
    return [
        math.log1p(count), (size / count) ** 0.5, distinct, fresh, repeats, repeats**0.5, upper, upper**0.5,
        odd, odd**0.5, of(DIGITS) ** 0.5, of(SENTENCE), common[0][1] / count, sum(n for _, n in common) / count,
        len(set(lines)) / len(lines), math.log1p(len(lines)) / math.log1p(count),
    ]


@dataclass
class PairwiseRanking:
    """Weights learnt from preference pairs, and the score that parts the classes."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, ridge: float = 1.0) -> PairwiseRanking:
        """Learn from feature rows with labels 1 (better) and 0.

        With only one label there are no pairs; every document then gets the
        score of a sure winner or loser.
        """
        width = rows.shape[1] if rows.ndim == 2 else len(features(None))
        good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
        if not len(good) or not len(bad):
            return cls(np.zeros(width), np.ones(width), np.zeros(width), math.inf if len(bad) else -math.inf)
        centre, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
        scaled = (rows - centre) / spread
        random = np.random.default_rng(0)
        wins = scaled[random.choice(good, pairs)] - scaled[random.choice(bad, pairs)]
        weights = np.zeros(width)
        for _ in range(25):  # Newton steps on the logistic loss
            chance = 1 / (1 + np.exp(-np.clip(wins @ weights, -30, 30)))
            slope = wins.T @ (1 - chance) - ridge * weights
            curve = (wins * (chance * (1 - chance))[:, None]).T @ wins + ridge * np.eye(width)
            step = np.linalg.solve(curve, slope)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        scores = scaled @ weights
        # The quantile with the fewest errors in both classes, in equal measure.
        cuts = np.quantile(scores, np.linspace(0, 1, 1001))
        low, high = np.sort(scores[bad]), np.sort(scores[good])
        errors = np.searchsorted(high, cuts) / len(high) + 1 - np.searchsorted(low, cuts) / len(low)
        best = np.flatnonzero(errors == errors.min())
        return cls(centre, spread, weights, float(cuts[best].mean()))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; ``THRESHOLD`` at the quantile that parts the classes."""
        raw = ((rows - self.centre) / self.spread) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw + math.log(THRESHOLD / (1 - THRESHOLD)), -700, 700)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> PairwiseRanking:
    """Learn from ``labels.quality`` (1 or 0) on at most ``per_class`` documents of each label."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(t) for t in batch.column(0).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], ["features", "label"])

    sample = labelled_sample(docs, labels, "quality", per_class).select(F.col("text").cast("binary"), "label")
    # Bounded: 2 * per_class rows of 16 numbers.
    rows = sample.mapInArrow(measure, "features array<double>, label int").toPandas()
    return PairwiseRanking.fit(np.array(rows["features"].tolist(), float), rows["label"].to_numpy())


def quality_scores(docs: DataFrame, model: PairwiseRanking) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each row; null texts count as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array([features(t.as_py()) for t in batch.column(1)], float)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(score, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, model: PairwiseRanking) -> DataFrame:
    """``docs`` without the documents scored under ``THRESHOLD``.  Rows that
    share a ``doc_id`` share the worst score; rows without one stay."""
    low = quality_scores(docs, model).where(F.col("score") < THRESHOLD).select("doc_id").distinct()
    return docs.join(low, "doc_id", "left_anti").select(*docs.columns)
