"""Toxicity scores by multiple-instance learning.

Labels are known for documents only. A sentence is toxic with probability
``sigmoid(bias + sum of its words' weights)``; a document is toxic if any of
its sentences is (noisy-or). Training fits the weights to document labels
through that rule, so the model also tells which sentences are at fault.

Null and empty texts have no sentences and score 0. Equal texts score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.io import materialize
from .words import NOT_ALPHANUMERIC, alphabet, blocks, split_words

#: Most labelled documents a model is fitted on.
SAMPLE_DOCS = 8_000
#: A word counts as evidence if this many sample documents hold it ...
MIN_DOCS = 5
#: ... and their toxic share lies this many standard errors above the average.
MIN_Z = 3.5
#: Sentences reported as offending score at least this.
SENTENCE_THRESHOLD = 0.3

_LETTERS = alphabet(NOT_ALPHANUMERIC, fold_case=True)
_ENDS = np.zeros(256, bool)
_ENDS[np.frombuffer(b".!?\n", np.uint8)] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Word hashes in ascending order, their weights, and the bias of every sentence."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the sentence each byte is in; texts never share one."""
    new = np.zeros(len(data) + 1, np.int32)
    new[1:] = _ENDS[data]
    new[offsets[:-1]] = 1
    return np.cumsum(new[:-1])


def _lookup(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted ``table``, or -1."""
    if not len(table):
        return np.full(len(hashes), -1)
    seen = np.zeros(1 << 16, bool)
    seen[table & np.uint64(0xFFFF)] = True
    out = np.full(len(hashes), -1)
    maybe = np.flatnonzero(seen[hashes & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(table, hashes[maybe]), len(table) - 1)
    hit = table[at] == hashes[maybe]
    out[maybe[hit]] = at[hit]
    return out


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its label, number of sentences, and the distinct words of each sentence."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for low, high, data, offsets in blocks(batch.column("text")):
            words = split_words(data, offsets, _LETTERS)
            sentence = _sentences(data, offsets)[words.starts] if len(words.starts) else np.zeros(0, np.int64)
            cuts = np.concatenate([[0], np.cumsum(words.counts)])
            rows = []
            for i in range(high - low):
                pairs = np.unique(
                    np.stack([sentence[cuts[i] : cuts[i + 1]].astype(np.uint64), words.hashes[cuts[i] : cuts[i + 1]]]), axis=1
                )
                rows.append((int(labels[low + i]), len(np.unique(pairs[0])), pairs[0].astype("<u4").tobytes(), pairs[1].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                names=["label", "n_sentences", "sentence", "word"],
            )


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a batch with the number of documents, and of toxic documents, that hold it."""
    for batch in filter(len, batches):
        labels = batch.column("label").to_numpy()
        own = [np.unique(np.frombuffer(b, np.int64)) for b in batch.column("word").to_pylist()]
        words, code = np.unique(np.concatenate(own), return_inverse=True)
        toxic = np.bincount(code, np.repeat(labels, [len(w) for w in own]), len(words)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words), pa.array(np.bincount(code, minlength=len(words)).astype(np.int64)), pa.array(toxic)],
            names=["hash", "held", "toxic"],
        )


def _evidence(tokens: DataFrame, rate: float) -> np.ndarray:
    """Hashes of the words that toxic documents hold more often than chance explains, ascending."""
    excess = (F.col("toxic") - F.col("held") * rate) / F.sqrt(F.col("held") * (rate * (1 - rate)))
    words = (
        tokens.select("label", "word").mapInArrow(_held, "hash long, held long, toxic long")
        .groupBy("hash").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
        .where((F.col("held") >= MIN_DOCS) & (excess >= MIN_Z))
    )
    return np.sort(np.array([r["hash"] for r in words.select("hash").collect()], np.int64).view(np.uint64))


def train_toxicity(labelled: DataFrame, steps: int = 400, penalty: float = 2e-5) -> ToxicityModel:
    """Fit to ``labelled`` (text, label), whose size the caller bounds.

    Executors turn texts into word hashes and choose the words that count as
    evidence; the driver sees these words and their places alone. With labels
    of one kind only, or none, the model gives every sentence the same score.
    Without evidence words every sentence scores alike, too.
    """
    tokens = materialize(
        labelled.mapInArrow(_tokens, "label int, n_sentences long, sentence binary, word binary"), "labelled-words"
    )
    rows, toxic_rows = tokens.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if toxic_rows in (0, rows):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0 if toxic_rows else -20.0)
    words = _evidence(tokens, toxic_rows / rows)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = [], []
            for sentence, word in zip(batch.column("sentence").to_pylist(), batch.column("word").to_pylist()):
                at = _lookup(words, np.frombuffer(word, np.uint64))
                places.append(np.frombuffer(sentence, "<u4")[at >= 0].tobytes())
                found.append(at[at >= 0].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("n_sentences"), pa.array(places, pa.binary()), pa.array(found, pa.binary())],
                names=["label", "n_sentences", "sentence", "feature"],
            )

    sample = tokens.mapInArrow(known, "label int, n_sentences long, sentence binary, feature binary").toPandas()
    y = sample["label"].to_numpy(np.float64)
    total = sample["n_sentences"].to_numpy(np.float64)
    sentence = np.frombuffer(b"".join(sample["sentence"]), "<u4").astype(np.int64)
    feature = np.frombuffer(b"".join(sample["feature"]), "<u4").astype(np.int64)
    doc = np.repeat(np.arange(len(y)), [len(b) // 4 for b in sample["feature"]])

    _, first, group = np.unique(doc << 32 | sentence, return_index=True, return_inverse=True)
    owner = doc[first]
    plain = total - np.bincount(owner, minlength=len(y))  # sentences without evidence
    weights, bias = np.zeros(len(words)), -4.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-(bias + np.bincount(group, weights=weights[feature], minlength=len(first)))))
        base = 1 / (1 + np.exp(-bias))
        log_clean = plain * np.log1p(-base)
        log_clean += np.bincount(owner, weights=np.log1p(-np.minimum(score, 1 - 1e-12)), minlength=len(y))
        clean = np.exp(np.minimum(log_clean, -1e-9))
        pull = np.where(y == 1, -clean / (1 - clean), 1.0) / len(y)  # slope of the loss by a sentence's score
        slope = np.append(
            np.bincount(feature, weights=(pull[owner] * score)[group], minlength=len(weights)) + penalty * weights,
            (pull[owner] * score).sum() + (pull * plain).sum() * base,
        )
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(words, weights, float(bias))


def _scored(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[dict]]]:
    """The score of each text and its offending sentences."""
    base = 1 / (1 + np.exp(-model.bias))
    scores, found = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    for low, high, data, offsets in blocks(texts):
        words = split_words(data, offsets, _LETTERS)
        if not len(words.starts):
            continue
        of_byte = _sentences(data, offsets)
        sentence = of_byte[words.starts]
        new = np.flatnonzero(np.diff(sentence, prepend=-1))
        row = np.repeat(np.arange(high - low), words.counts)
        log_clean = np.bincount(row[new], minlength=high - low) * np.log1p(-base)
        at = _lookup(model.words, words.hashes)
        hits = np.flatnonzero(at >= 0)
        if len(hits):
            known = np.unique(np.stack([sentence[hits], at[hits]]), axis=1)  # a word counts once in a sentence
            ids, group = np.unique(known[0], return_inverse=True)
            own = 1 / (1 + np.exp(-(model.bias + np.bincount(group, weights=model.weights[known[1]]))))
            owner = row[np.searchsorted(sentence, ids)]
            log_clean += np.bincount(owner, np.log1p(-np.minimum(own, 1 - 1e-12)) - np.log1p(-base), high - low)
            for s, p, r in zip(ids, own, owner):
                if p >= SENTENCE_THRESHOLD:
                    begin, end = np.searchsorted(of_byte, [s, s + 1])
                    before, sentence_text = data[offsets[r] : begin].tobytes(), data[begin:end].tobytes()
                    found[low + r].append({"start": len(before.decode()), "length": len(sentence_text.decode()), "score": float(p)})
        scores[low:high] = -np.expm1(log_clean)
    return scores, found


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` and its offending ``sentences``.

    ``sentences`` holds the place of each (``start`` and ``length`` in
    characters of the text) with its own score.
    """
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = _scored(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores), pa.array(found, pa.list_(span))],
                names=["doc_id", "score", "sentences"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, sentences array<struct<start: long, length: long, score: double>>"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs``, all columns, without the texts that score ``threshold`` or more."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scored(batch.column("text"), model)[0] < threshold))

    return docs.mapInArrow(clean, docs.schema)
