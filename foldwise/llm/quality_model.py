"""A byte-level convolutional network that scores text quality."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Bytes in half a chunk; chunks overlap by half. Numbers per byte, and filters.
HALF, WIDTH, FILTERS = 8, 8, 64
#: Chunks scored at a time, which bounds memory for long texts.
AT_ONCE = 1 << 14


def halves(text: str | None) -> np.ndarray:
    """The bytes of a whole text in rows of half a chunk, zero-filled; at least two rows."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    rows = max(2, -(-len(data) // HALF))
    return np.pad(data, (0, rows * HALF - len(data))).reshape(rows, HALF)


@dataclass
class ByteNetwork:
    """Byte vectors, filters over chunks, and the weights that combine the largest response of each filter."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed).normal
        size = 2 * HALF * WIDTH
        return cls(*(a.astype(np.float32) for a in (
            draw(0, 0.5, (256, WIDTH)), draw(0, size ** -0.5, (size, FILTERS)), np.zeros(FILTERS),
            draw(0, FILTERS ** -0.5, FILTERS), np.zeros(1))))

    def chunks(self, rows: np.ndarray) -> np.ndarray:
        """Vectors of overlapping chunks."""
        half = self.vectors[rows].reshape(len(rows), -1)
        return np.concatenate([half[:-1], half[1:]], 1)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response over the whole text, and the chunk that gave it."""
        best, place = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for start in range(0, len(rows) - 1, AT_ONCE):
            responses = self.chunks(rows[start:start + AT_ONCE + 1]) @ self.filters
            top = responses.argmax(0)
            value = responses[top, np.arange(FILTERS)]
            place = np.where(value > best, top + start, place)
            best = np.maximum(best, value)
        return best, place

    def score(self, text: str | None) -> float:
        hidden = np.tanh(self.pooled(halves(text))[0] + self.bias)
        return float(1 / (1 + np.exp(-np.clip(hidden @ self.weights + self.offset[0], -30, 30))))

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss; only the chunks that gave the largest responses take part."""
        sums = [np.zeros_like(a) for a in vars(self).values()]
        vectors, filters, bias, weights, offset = sums
        for rows, label in zip(texts, labels):
            best, place = self.pooled(rows)
            hidden = np.tanh(best + self.bias)
            error = 1 / (1 + np.exp(-np.clip(hidden @ self.weights + self.offset[0], -30, 30))) - label
            back = error * self.weights * (1 - hidden ** 2)
            used = np.concatenate([rows[place], rows[place + 1]], 1)
            weights += error * hidden
            offset += error
            bias += back
            filters += self.vectors[used].reshape(FILTERS, -1).T * back
            np.add.at(vectors, used, (self.filters.T * back[:, None]).reshape(FILTERS, 2 * HALF, WIDTH))
        return [s / len(texts) for s in sums]


def train(texts: list[str | None], labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.004,
          seed: int = 5) -> ByteNetwork:
    """Fit by Adam; both labels weigh the same. Without examples of both the network scores them as they are."""
    network, draw = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, float)
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(map(len, groups)):
        network.weights[:] = 0
        network.offset[:] = 0 if not len(labels) else 5 if labels[0] else -5
        return network
    rows, values = [halves(t) for t in texts], list(vars(network).values())
    mean, square = [np.zeros_like(a) for a in values], [np.zeros_like(a) for a in values]
    steps = max(1, epochs * len(labels) // batch)
    for step in range(1, steps + 1):
        chosen = np.concatenate([draw.choice(g, batch // 2) for g in groups])
        for a, g, m, s in zip(values, network.gradients([rows[i] for i in chosen], labels[chosen]), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            a -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 3000, id: str = "doc_id",
                text: str = "text") -> ByteNetwork:
    """Train on a seeded sample of at most most_rows labelled documents, whole texts; null labels are left out.

    labels holds only rows that may be learned from.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(
        F.col(id).alias("its"), F.col(label).alias("label")).distinct().orderBy(F.xxhash64("its"), "its").limit(most_rows)
    sample = docs.join(F.broadcast(chosen), F.col(id) == F.col("its")).select(
        "its", F.col(text).alias("text"), "label").toPandas().sort_values("its")
    return train([t if isinstance(t, str) else None for t in sample["text"]], sample["label"].to_numpy())


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text") -> Column:
    """A column with each whole text's probability of label 1; null and empty texts get the same score."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return scored(text)
