"""Continuous de-duplication: one record per (normalised company, date_sourced),
the one with the lowest row_id seen so far.

Design: a streaming aggregation keeps, per key, ``min_by(row, row_id)`` in
Spark's RocksDB state store (on disk and checkpointed, so state may exceed
memory and a restart resumes it exactly). Map-side partial aggregation keeps
one candidate per key and task, so a hot key never floods one task. In update
mode each micro-batch emits the keys it touched, which are appended to the
table as files of their own: a batch costs what it holds and leaves earlier
files alone. A replayed batch writes its own folder again. Readers take the
newest record of each key; :func:`compact_dedup_table`, run now and then,
merges what has piled up, so that they read less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import norm_key
from ..ruleset import RuleSet
from ..sources.io import join_path, path_exists, read_parquet_if_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keyed_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """The first record of each key: _k1, _k2 (the key), _row (the whole record), _o (its place)."""
    keyed = df.select(
        norm_key(rules.company_col).alias("_k1"),
        F.col(rules.date_sourced_col).alias("_k2"),
        F.struct(*df.columns).alias("_row"),
        F.col(rules.order_by).alias("_o"),
    )
    return _first_rows(keyed)


def _first_rows(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("_k1", "_k2").agg(F.min_by("_row", "_o").alias("_row"), F.min("_o").alias("_o"))


def upsert_batch(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Append one micro-batch of :func:`keyed_rows`, in a folder named by its id."""
    batch.write.mode("overwrite").parquet(join_path(work_dir, "table", f"batch_id={batch_id}"))


def start_dedup_stream(spark: SparkSession, source_dir: str, rules: RuleSet, work_dir: str,
                       file_glob: str = "*.parquet", available_now: bool = True):
    """Start the de-duplicating stream over Parquet files arriving in ``source_dir``."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(source_dir)
    writer = (
        keyed_rows(stream, rules).writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: upsert_batch(df, bid, work_dir))
        .option("checkpointLocation", join_path(work_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a starting stream takes a copy of the settings
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stored_rows(spark: SparkSession, work_dir: str, before: int | None = None) -> DataFrame:
    """Appended and merged rows that still count, optionally of batches ``before`` one."""
    rows = spark.read.parquet(join_path(work_dir, "table"))
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    merged = read_parquet_if_exists(spark, join_path(work_dir, "merged"))
    whole = [] if merged is None else sorted((r[0] for r in merged.select("until_batch").distinct().collect()), reverse=True)
    for until in whole:
        if path_exists(spark, join_path(work_dir, "merged", f"until_batch={until}", "_SUCCESS")):
            base = merged.where(F.col("until_batch") == until).drop("until_batch")
            return base.unionByName(rows.where(F.col("batch_id") > until).drop("batch_id"))
    return rows.drop("batch_id")


def compact_dedup_table(spark: SparkSession, work_dir: str) -> None:
    """Merge all batches so far into one set of files, which readers then use instead.

    The stream may go on meanwhile. Files that were merged stay where they
    are, for readers that have begun; the owner of ``work_dir`` removes them.
    """
    newest = spark.read.parquet(join_path(work_dir, "table")).agg(F.max("batch_id")).first()[0]
    rows = stored_rows(spark, work_dir, before=newest + 1)
    _first_rows(rows).write.mode("overwrite").parquet(join_path(work_dir, "merged", f"until_batch={newest}"))


def read_dedup_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The kept records, one per key."""
    return _first_rows(stored_rows(spark, work_dir)).select("_row.*")
