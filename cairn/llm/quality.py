"""Text quality by a small convolutional network over bytes, in numpy.

Filters of a few bytes slide over the whole document. In each overlapping chunk
every filter's largest response is kept, a hidden layer reads these, and its
units' mean and largest value over all chunks are combined into one probability.
A chunk thus also shows what is missing from it, which gives repetition away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import as_bytes
from cairn.session import ship_package

WIDTH, STRIDE = 6, 2
#: Filter positions in a chunk; each chunk shares half of them with the next.
CHUNK = 128
EMBEDDED, FILTERS, HIDDEN = 6, 24, 16
#: Filter positions that are worked on at once, which bounds memory for long texts.
_BLOCK = CHUNK * 512


@dataclass
class QualityModel:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.filter_bias, self.hidden, self.hidden_bias, self.output, self.output_bias]

    def tables(self) -> np.ndarray:
        """What a byte adds to each filter at each place of its window."""
        return (self.embedding @ self.filters).astype(np.float32)

    def score(self, text: bytes, tables: np.ndarray) -> float:
        """The probability that a text is good."""
        pooled = _pool_chunks(text, tables)[0]
        units = np.maximum(pooled @ self.hidden + self.filter_free_bias(), 0)
        logit = np.concatenate([units.mean(0), units.max(0)]) @ self.output + self.output_bias[0]
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    def filter_free_bias(self) -> np.ndarray:
        """The hidden layer's bias with the filters' own biases folded in."""
        return self.hidden_bias + self.filter_bias @ self.hidden


def _pool_chunks(text: bytes, tables: np.ndarray, placed: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each filter's largest response in each chunk and, if ``placed``, the filter position it comes from."""
    data = np.frombuffer(text + bytes(max(0, WIDTH - len(text)) + STRIDE - 1), np.uint8)
    half = CHUNK // 2
    n = (len(data) - WIDTH) // STRIDE + 1
    tops, places = [], []
    for start in range(0, n, _BLOCK):
        stop = min(start + _BLOCK, n)
        response = np.take(tables[0], data[start * STRIDE:(stop - 1) * STRIDE + 1:STRIDE], axis=0)
        for i in range(1, WIDTH):
            response += np.take(tables[i], data[start * STRIDE + i:(stop - 1) * STRIDE + i + 1:STRIDE], axis=0)
        whole = len(response) // half * half
        parts = [(response[:whole].reshape(-1, half, response.shape[1]), start)] if whole else []
        if whole < len(response):
            parts.append((response[None, whole:], start + whole))
        for part, at in parts:
            tops.append(part.max(1))
            if placed:
                places.append((part == tops[-1][:, None]).argmax(1) + at + half * np.arange(len(part))[:, None])
    top, place = np.concatenate(tops), np.concatenate(places) if placed else None
    if len(top) == 1:
        return top, place
    later = top[1:] > top[:-1]  # a chunk is two halves, and shares each with a neighbour
    return np.where(later, top[1:], top[:-1]), np.where(later, place[1:], place[:-1]) if placed else None


def _new_model(seed: int = 7) -> QualityModel:
    pick = np.random.default_rng(seed)
    normal = lambda *shape, scale: pick.normal(0, scale, shape)
    return QualityModel(normal(256, EMBEDDED, scale=0.5), normal(WIDTH, EMBEDDED, FILTERS, scale=0.3), np.zeros(FILTERS),
                        normal(FILTERS, HIDDEN, scale=0.3), np.zeros(HIDDEN), normal(2 * HIDDEN, scale=0.2), np.zeros(1))


def _slopes(model: QualityModel, text: bytes, good: int, tables: np.ndarray) -> list[np.ndarray]:
    """Gradients of the log loss of one text. Only positions that were pooled carry any."""
    pooled, place = _pool_chunks(text, tables, placed=True)
    responses = pooled + model.filter_bias
    before = responses @ model.hidden + model.hidden_bias
    units = np.maximum(before, 0)
    top = units.argmax(0)
    combined = np.concatenate([units.mean(0), units.max(0)])
    error = 1 / (1 + np.exp(-np.clip(combined @ model.output + model.output_bias[0], -30, 30))) - good
    d_units = np.repeat(error * model.output[None, :HIDDEN] / len(units), len(units), 0)
    d_units[top, np.arange(HIDDEN)] += error * model.output[HIDDEN:]
    d_units *= before > 0
    d_pooled = d_units @ model.hidden.T
    data = np.frombuffer(text + bytes(max(0, WIDTH - len(text)) + STRIDE - 1), np.uint8)
    windows = data[place[..., None] * STRIDE + np.arange(WIDTH)]  # chunk, filter, byte of the window
    d_filters = np.einsum("cf,cfwe->wef", d_pooled, model.embedding[windows], optimize=True)
    d_bytes = np.einsum("cf,wef->cfwe", d_pooled, model.filters, optimize=True).reshape(-1, EMBEDDED)
    flat = windows.reshape(-1)
    d_embedding = np.stack([np.bincount(flat, d_bytes[:, e], 256) for e in range(EMBEDDED)], 1)
    return [d_embedding, d_filters, d_pooled.sum(0), responses.T @ d_units, d_units.sum(0), error * combined, np.array([error])]


def train(texts: list[bytes], good: np.ndarray, passes: int = 5, batch: int = 16, rate: float = 0.01) -> QualityModel:
    """Adam over small batches, in an order that depends only on the input."""
    model, pick = _new_model(), np.random.default_rng(11)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]
    step, total = 0, passes * -(-len(texts) // batch)
    for _ in range(passes):
        for own in np.array_split(pick.permutation(len(texts)), -(-len(texts) // batch)):
            step += 1
            tables = model.tables()
            slopes = [sum(s) / len(own) for s in zip(*(_slopes(model, texts[i], good[i], tables) for i in own))]
            now = rate * (1 - step / (total + 1))
            for value, slope, (first, second) in zip(model.parameters(), slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                value -= now * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 1600, max_bytes: int = 12_000) -> QualityModel:
    """Train on at most ``max_rows`` labelled texts of at most ``max_bytes`` bytes, half of them bad if there are enough.

    Rows are drawn by a hash of ``doc_id``. A document labelled both ways counts
    as bad; null ids, labels and texts are left out. The output is shifted from
    the share of good texts in the sample to that among all labels. Without
    labels every text scores one half.
    """
    ship_package(docs.sparkSession)
    known = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    count = dict(known.groupBy("quality").count().collect())
    ordered = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = ordered.filter("quality = 0").limit(max_rows // 2).union(ordered.filter("quality = 1").limit(max_rows // 2))
    sample = (docs.select("doc_id", "text").filter(F.octet_length("text") <= max_bytes)
              .join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "quality").toArrow()  # at most max_rows rows
              .sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    good = sample["quality"].to_numpy().astype(int)
    if not len(good):
        model = _new_model()
        model.output[:] = 0
        return model
    model = train(as_bytes(sample["text"].combine_chunks()), good)
    share = lambda bad, fine: np.log((fine + 0.5) / (bad + 0.5))
    model.output_bias += share(count.get(0, 0), count.get(1, 0)) - share((good == 0).sum(), good.sum())
    return model


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality") -> DataFrame:
    """Every row of ``docs`` with the probability, as ``column``, that its whole text is good.

    A null text scores like an empty one. A column that already has the name is
    replaced; others stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        tables = fitted.tables()
        for texts in batches:
            yield pa.array([fitted.score(t or b"", tables) for t in as_bytes(texts)], pa.float64())

    return docs.withColumn(column, F.arrow_udf(score, "double")("text"))
