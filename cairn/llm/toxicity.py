"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

The labels say only whether a document is toxic. Severity grades come from the
labelled sample itself: 0 is not toxic, and toxic documents are graded 1 to
``GRADES`` by how much of their text consists of terms that toxic documents use
far more than others. One weight vector serves all grades; ordered thresholds
turn its score into P(grade > k), and their sum is the expected severity.

A feature is a whole word or the first letters of a longer word, which catches
inflected forms. Its value is its smoothed share of the document's words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import ship_package

GRADES = 3
FEATURE_BITS = 20
PREFIXES = (3, 4, 5, 6, 7, 8)
#: Words added to a document's length, so that one hit in a short text counts less.
SMOOTHING = 60
CACHED_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")
_RESULT = "severity double, toxic_probability double, grade int"


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its proper prefixes."""
    mask = (1 << FEATURE_BITS) - 1
    parts = [word + "$", *(word[:n] for n in PREFIXES if len(word) > n)]
    return [zlib.crc32(p.encode()) & mask for p in parts]


@dataclass
class SeverityModel:
    """``weights`` of the features that matter, and the ascending grade ``thresholds``."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(score)[:, None], -50, 50)))


class _WordScores(dict):
    """The summed weights of a word's features, worked out when a word is first met."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return value


def score_toxicity(docs: DataFrame, model: SeverityModel, column: str = "toxicity") -> DataFrame:
    """Every row of ``docs`` with a struct ``column`` (severity, toxic_probability, grade).

    ``severity`` is the expected grade, ``grade`` the number of thresholds that
    are more likely passed than not. The whole text is scored; a null text or
    one without words scores like a text without any known term. A column that
    already has the name is replaced; all others stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        words = _WordScores(fitted.weights)
        for batch in texts:
            scores = np.zeros(len(batch))
            for i, text in enumerate(batch):
                found = _WORD.findall((text.as_py() or "").lower())
                scores[i] = sum(map(words.__getitem__, found)) / (len(found) + SMOOTHING)
            above = fitted.above(scores)
            yield pa.StructArray.from_arrays(
                [pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array((above >= 0.5).sum(1), pa.int32())],
                ["severity", "toxic_probability", "grade"])

    return docs.withColumn(column, F.arrow_udf(score, _RESULT)("text"))


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_features: int = 3000) -> SeverityModel:
    """Fit on at most ``max_rows`` labelled documents, at most a third of them toxic.

    Rows are drawn by a hash of ``doc_id``, so a rerun draws the same ones. A
    document labelled both ways counts as toxic; null ids and labels are left
    out. Without both kinds of label no document is called toxic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = (labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn = known.filter("toxic = 1").limit(max_rows // 3).union(known.filter("toxic = 0").limit(max_rows * 2 // 3))
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most max_rows rows of two numbers
              .select("text", F.col("toxic").cast("int").alias("toxic")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                found = Counter(_WORD.findall((text or "").lower()))
                total: Counter = Counter()
                for word, n in found.items():
                    for f in word_features(word):
                        total[f] += n
                share = np.fromiter(total.values(), np.float32, len(total)) / (found.total() + SMOOTHING)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([toxic], pa.int32()),
                     pa.array([np.fromiter(total, np.int32, len(total)).tobytes()], pa.binary()),
                     pa.array([share.tobytes()], pa.binary())], ["toxic", "features", "shares"])

    rows = sample.mapInArrow(count, "toxic int, features binary, shares binary").toArrow()
    toxic = rows["toxic"].to_numpy()
    features = [np.frombuffer(x, np.int32) for x in rows["features"].to_pylist()]
    shares = [np.frombuffer(x, np.float32) for x in rows["shares"].to_pylist()]
    return _fit(toxic, features, shares, max_features)


def _fit(toxic: np.ndarray, features: list, shares: list, max_features: int) -> SeverityModel:
    if not toxic.any() or toxic.all():
        return SeverityModel({}, np.arange(20.0, 20.0 + GRADES))
    row = np.repeat(np.arange(len(toxic)), [len(x) for x in features])
    feature, share = np.concatenate(features), np.concatenate(shares).astype(float)
    # Keep the features whose mean share differs most, in standard errors.
    size, per_class = 1 << FEATURE_BITS, []
    for kind in (0, 1):
        own = toxic[row] == kind
        n = (toxic == kind).sum()
        mean = np.bincount(feature[own], share[own], size) / n
        square = np.bincount(feature[own], share[own] ** 2, size) / n
        per_class.append((mean, (square - mean**2 + 1e-8) / n))
    gap = per_class[1][0] - per_class[0][0]
    strength = np.abs(gap) / np.sqrt(per_class[0][1] + per_class[1][1])
    kept = np.argsort(-strength, kind="stable")[:max_features]
    kept = kept[strength[kept] > 3]
    column = np.full(size, -1)
    column[kept] = np.arange(len(kept))
    inside = column[feature] >= 0
    row, feature, share = row[inside], column[feature[inside]], share[inside]
    # Grade toxic documents by the share of toxic terms.
    evidence = np.bincount(row, share * (gap[kept] > 0)[feature], len(toxic))
    cuts = np.quantile(evidence[toxic == 1], np.arange(1, GRADES) / GRADES)
    grade = np.where(toxic == 1, 1 + np.searchsorted(cuts, evidence, side="right"), 0)
    weights, thresholds = _cumulative_link(row, feature, share, grade, len(kept))
    return SeverityModel({int(f): float(w) for f, w in zip(kept, weights) if w}, thresholds)


def _cumulative_link(row: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, n_features: int,
                     steps: int = 400, rate: float = 0.1, shrink: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds that maximise the likelihood of the grades.

    P(grade <= k) is the logistic function of ``threshold[k] - weights . x``.
    Thresholds are a first value plus positive gaps, which keeps them in order.
    """
    n, scale = len(grade), 100.0  # shares are small; scaled, weights stay near 1
    value = value * scale
    free = np.concatenate([np.zeros(n_features), [2.0], np.zeros(GRADES - 1)])
    first, second = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        weights, gaps = free[:n_features], np.exp(free[n_features + 1:])
        thresholds = free[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, value * weights[feature], n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = (1 / (1 + np.exp(-np.clip(edges[grade + k] - score, -40, 40))) for k in (1, 0))
        likely = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        by_score = (d_upper - d_lower) / n
        by_threshold = np.bincount(grade, -d_upper, GRADES + 1)[:-1] + np.bincount(grade, d_lower, GRADES + 1)[1:]
        by_threshold /= n
        slope = np.concatenate([np.bincount(feature, value * by_score[row], n_features) + shrink * weights,
                                [by_threshold.sum()], by_threshold[::-1].cumsum()[::-1][1:] * gaps])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        free = free - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(free[n_features + 1:])
    return free[:n_features] * scale, free[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
