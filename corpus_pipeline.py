"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what is left of ``docs``;
``run`` writes every stage's result to the shared folder and reads it again, so
that a stage starts from files and a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualm.llm import jaccard, lines, mixing, packing, toxicity
from qualm.llm.labelled import labelled_sample
from qualm.sources.io import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that score as toxic, learnt from the ``labels`` table."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    sample = labelled_sample(docs, labels, "toxic", 4, 2, toxicity.SAMPLE_DOCS)
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(sample))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that resemble an earlier line, and documents that hold nothing else."""
    return lines.drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return jaccard.drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Orders documents so that every stretch holds the sources in their target shares; ``position`` is the place in that order."""
    own = docs.withColumnRenamed("block", "_own_block")
    placed = mixing.mix_sources(own).orderBy("position")
    return placed.select(*[F.col("_own_block" if c == "block" else c).alias(c) for c in docs.columns if c != "position"], "position")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 1024, which follow the mixture's order."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order="position")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, on the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
