"""Quality scores from word vectors and a small neural network.

1. Random indexing: every kind of word has a fixed sparse random vector; the
   word vector is the sum of the random vectors of its neighbours over the
   whole corpus. Executors count neighbours, Spark sums them.
2. A document is the mean of its words' own and neighbour vectors.
3. A two-layer network turns that into a probability; a temperature fitted on
   rows kept back from training calibrates it.

A word is a run of letters of one case, digits, or signs; runs of more than
three characters share a vector if their last three agree, so that unseen
words have one too. Null and empty texts are the zero vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import blocks, mixed

#: Most labelled documents a model is fitted on.
SAMPLE_DOCS = 20_000
#: Kinds of words, and length of their vectors.
KINDS, SIZE = 2048, 48

_CLASS = np.zeros(256, np.uint8)  # 0: space
_CLASS[0x21:] = 4
_CLASS[0x30:0x3A] = 3
_CLASS[0x41:0x5B] = 2
_CLASS[0x61:0x7B] = 1
_CLASS[0x80:] = 1
_CLASS[0x0A] = 5

_rng = np.random.default_rng(7)
_INDEX = np.zeros((KINDS, SIZE), np.float32)
for _row in _INDEX:
    _row[_rng.choice(SIZE, 6, replace=False)] = [1, 1, 1, -1, -1, -1]


@dataclass(frozen=True)
class QualityModel:
    """Vectors of the kinds of words, the network's weights and its temperature."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    shift: np.ndarray
    scale: np.ndarray
    temperature: float

    def score(self, documents: np.ndarray) -> np.ndarray:
        hidden, bias, out, last = self.layers
        z = np.tanh((documents - self.shift) / self.scale @ hidden + bias) @ out + last
        return 1 / (1 + np.exp(-np.clip(z / self.temperature, -30, 30)))


def _kinds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kind of each word and the text it is in."""
    kind = _CLASS[data]
    ends = np.ones(len(data), bool)
    ends[:-1] = kind[1:] != kind[:-1]
    ends[offsets[1:][offsets[1:] > 0] - 1] = True
    last = np.flatnonzero(ends)
    length = np.minimum(np.diff(last, prepend=-1), 4)
    use = kind[last] > 0
    last, length = last[use], length[use]
    code = length.astype(np.uint64) * np.uint64(8) + kind[last]
    for back in range(3):
        code = code * np.uint64(256) + np.where(length > back, data[np.maximum(last - back, 0)], 0).astype(np.uint64)
    return (mixed(code) % np.uint64(KINDS)).astype(np.int64), np.searchsorted(offsets, last, "right") - 1


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = np.zeros(KINDS * KINDS, np.int64)
    for batch in batches:
        for _, _, data, offsets in blocks(batch.column("text")):
            kind, row = _kinds(data, offsets)
            near = row[1:] == row[:-1]
            pairs += np.bincount((kind[:-1] * KINDS + kind[1:])[near], minlength=KINDS * KINDS)
    pairs = pairs.reshape(KINDS, KINDS)
    sums = (pairs + pairs.T) @ _INDEX.astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(KINDS)), *[pa.array(c) for c in sums.T]], names=["kind", *[f"v{i}" for i in range(SIZE)]]
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all kinds of words, learnt from all texts: a table of fixed size."""
    columns = [f"v{i}" for i in range(SIZE)]
    sums = (
        docs.select("text")
        .mapInArrow(_neighbours, "kind long, " + ", ".join(f"{c} double" for c in columns))
        .groupBy("kind")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .toPandas()
    )
    near = np.zeros((KINDS, SIZE))
    near[sums["kind"].to_numpy()] = sums[columns].to_numpy()
    near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
    return np.hstack([_INDEX / np.sqrt(6), near]).astype(np.float32)


def _documents(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text."""
    out = np.zeros((len(texts), vectors.shape[1]))
    for low, high, data, offsets in blocks(texts):
        if not len(data):
            continue
        kind, row = _kinds(data, offsets)
        for a in range(0, high - low, 512):
            b = min(a + 512, high - low)
            i, j = np.searchsorted(row, [a, b])
            counts = np.bincount((row[i:j] - a) * KINDS + kind[i:j], minlength=(b - a) * KINDS).reshape(b - a, KINDS)
            total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
            out[low + a : low + b] = counts.astype(np.float32) @ vectors / total
    return out


def train_quality(labelled: DataFrame, vectors: np.ndarray, hidden: int = 32, epochs: int = 60) -> QualityModel:
    """Fit the network to ``labelled`` (text, label), whose size the caller bounds."""

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _documents(batch.column("text"), vectors).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([r.tobytes() for r in found], pa.binary())], names=["label", "vector"]
            )

    sample = labelled.mapInArrow(pooled, "label int, vector binary").toPandas()
    width = vectors.shape[1]
    x = np.array([np.frombuffer(b, np.float32) for b in sample["vector"]], np.float64).reshape(-1, width)
    y = sample["label"].to_numpy(np.float64)
    order = np.lexsort((y, *x.T[:4]))  # the same for every order of the input rows
    rng = np.random.default_rng(11)
    order = order[rng.permutation(len(order))]
    x, y = x[order], y[order]
    kept = len(y) // 5  # for the temperature
    if len(y) - kept < 2 or y[kept:].min() == y[kept:].max():
        rate = (y.sum() + 1) / (len(y) + 2)
        flat = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), float(np.log(rate / (1 - rate))))
        return QualityModel(vectors, flat, np.zeros(width), np.ones(width), 1.0)
    shift, scale = x[kept:].mean(axis=0), x[kept:].std(axis=0) + 1e-3
    z = (x - shift) / scale
    shapes = [(width, hidden), (hidden,), (hidden,), (1,)]
    weights = [rng.normal(0, 1 / np.sqrt(s[0]), s) if i % 2 == 0 else np.zeros(s) for i, s in enumerate(shapes)]
    mean, square, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for _ in range(epochs):
        for at in np.array_split(kept + rng.permutation(len(y) - kept), max(1, (len(y) - kept) // 128)):
            h = np.tanh(z[at] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30))) - y[at]) / len(at)
            back = np.outer(error, weights[2]) * (1 - h**2)
            slopes = [z[at].T @ back + 1e-4 * weights[0], back.sum(axis=0), h.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                weights[i] = weights[i] - 3e-3 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    layers = (weights[0], weights[1], weights[2], float(weights[3][0]))
    model = QualityModel(vectors, layers, shift, scale, 1.0)
    raw = np.clip(model.score(x[:kept]), 1e-12, 1 - 1e-12)
    logit = np.log(raw / (1 - raw))
    choices = np.geomspace(0.5, 8, 41)
    loss = [np.mean(np.logaddexp(0, np.where(y[:kept] == 1, -logit, logit) / t)) for t in choices] if kept else [0]
    return QualityModel(vectors, layers, shift, scale, float(choices[int(np.argmin(loss))]) if kept else 1.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: ``doc_id`` and the probability ``score`` of good quality."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(_documents(batch.column("text"), model.vectors))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
