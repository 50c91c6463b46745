"""The operators applied to a data folder, each with its production parameters.

Every function takes (spark, data_dir) and covers whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import embeddings, fingerprints, jaccard, licenses, lines, mixing, neighbours, packing, quality, substrings, toxicity
from .labelled import in_fold, labelled_sample


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _decided(scored: DataFrame, folds: int, held_fold: int) -> DataFrame:
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), folds, held_fold).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents")
    sample = labelled_sample(docs, _table(spark, data_dir, "labels"), "toxic", 4, 2, toxicity.SAMPLE_DOCS)
    return _decided(toxicity.score_toxicity(docs, toxicity.train_toxicity(sample)), 4, 2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels outside fold 0 of 5."""
    docs = _table(spark, data_dir, "documents")
    sample = labelled_sample(docs, _table(spark, data_dir, "labels"), "quality", 5, 0, quality.SAMPLE_DOCS)
    model = quality.train_quality(sample, quality.word_vectors(docs))
    return _decided(quality.score_quality(docs, model), 5, 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document: places of the counted phrases, and all labels."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    labels = F.array_union("base_labels", F.transform("found", lambda d: d["label"]))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        "score",
        "found",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more: links and components."""
    return embeddings.near_vectors(_table(spark, data_dir, "embeddings"), threshold=0.9)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 20 or more words that occur earlier; the kept text as a SHA-256 digest."""
    found = substrings.remove_repeats(_table(spark, data_dir, "documents"), size=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 80 % of their five-word shingles, with the smallest id of their component."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"), size=5, percent=80)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that are 80 % like an earlier line anywhere."""
    return lines.drop_repeated_lines(_table(spark, data_dir, "documents"), percent=80)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture of all sources, small ones lifted."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and their likeness."""
    return fingerprints.edited_fingerprints(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
