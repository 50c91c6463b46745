"""Labelled samples for classifiers that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, as text, falls in one of ``folds`` parts. Null ids do."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_fold: int, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts outside the held-out fold: ``text`` and ``label`` (0 or 1).

    The sample is the labels with the smallest id hashes, so it is the same on
    every run. Its size is bounded, which makes it safe to broadcast: the
    texts are filtered where they are read, without a shuffle.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~in_fold(F.col("doc_id"), folds, held_fold))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
