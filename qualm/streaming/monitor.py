"""Continuous quality monitoring: the scorecard of each load day, kept current
as records stream in, late and out of order included.

Design: every figure of a scorecard comes from counts that add up. A
micro-batch is reduced to the counts of each load day, and to the number of
records per day and uniqueness key. Earlier records are not read again: the
day counts are added to those in the result table, and the keys are looked up
among the stored ones of the same days, which tells how many records became
repeated. Months whose days changed are rewritten, at one row per day.

A batch first writes its keys and then the months' new rows to folders named
by its id, and only then replaces result partitions. A replayed batch finds
its finished rows and publishes them again instead of adding twice, so a
restart neither loses nor double-counts records. Key files pile up with the
batches; :func:`compact_monitor_keys`, run now and then, merges them.

Records without a load time belong to no day and are not counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import quality_counts, uniqueness_key
from ..operators.rules import rule_columns
from ..operators.score import scored_counts
from ..ruleset import RuleSet
from ..sources.io import join_path, path_exists, read_parquet_if_exists
from .dedup import stored_rows

RESULT_COLUMNS = (
    "load_date",
    "total_records",
    "composite_score",
    "completeness",
    "consistency",
    "accuracy",
    "uniqueness",
)


def _repeated(n: Column) -> Column:
    """Records in repeated keys, for a key with ``n`` records."""
    return F.when(n > 1, n).otherwise(0)


def _newly_repeated(own: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per load day, how many more records share their key with another now that ``own`` joins ``earlier``."""
    known = earlier.select(F.col("load_date").alias("_day"), F.col("key").alias("_key"), F.col("n").alias("_n"))
    same = (F.col("load_date") == F.col("_day")) & (F.col("key") == F.col("_key"))
    before = F.coalesce(F.sum("_n"), F.lit(0))
    keys = own.join(known, same, "left").groupBy("load_date", "key").agg(F.first("n").alias("n"), before.alias("before"))
    return keys.groupBy("load_date").agg(F.sum(_repeated(F.col("before") + F.col("n")) - _repeated(F.col("before"))).alias("u_dup"))


def monitor_batch(spark: SparkSession, batch: DataFrame, batch_id: int, rules: RuleSet, work_dir: str,
                  time_col: str = "loaded_at") -> None:
    """Add one micro-batch to the scorecards of the load days it touches."""
    results = join_path(work_dir, "per_day")
    stage = join_path(work_dir, "staging", f"batch_id={batch_id}")
    if not path_exists(spark, join_path(stage, "_SUCCESS")):
        columns = [c for c in rule_columns(batch.columns, rules) if c != "load_date"]
        dated = batch.select(F.to_date(time_col).alias("load_date"), *columns).where("load_date is not null")
        keys_dir = join_path(work_dir, "keys")
        own_dir = join_path(keys_dir, "table", f"batch_id={batch_id}")
        keys = dated.groupBy("load_date", uniqueness_key(rules).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        # Sorted by day, so that a later batch skips the row groups of other days.
        keys.sortWithinPartitions("load_date").write.mode("overwrite").parquet(own_dir)
        own = spark.read.parquet(own_dir)
        month = F.date_format("load_date", "yyyy-MM")
        low, high, months = own.agg(F.min("load_date"), F.max("load_date"), F.collect_set(month)).first()
        if not months:
            return
        earlier = stored_rows(spark, keys_dir, before=batch_id).where(F.col("load_date").between(low, high))
        counts = quality_counts(dated, rules, ["load_date"]).join(_newly_repeated(own, earlier), "load_date")
        counts = counts.withColumn("load_month", month)
        current = read_parquet_if_exists(spark, results)
        if current is not None:
            counts = counts.unionByName(current.where(F.col("load_month").isin(months)).select(*counts.columns))
        added = [c for c in counts.columns if c not in ("load_month", "load_date")]
        counts = counts.groupBy("load_month", "load_date").agg(*[F.sum(c).alias(c) for c in added])
        scored_counts(counts, rules, columns).write.mode("overwrite").parquet(stage)
    (
        spark.read.parquet(stage)
        .repartition("load_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_month")
        .parquet(results)
    )


def start_quality_monitor(spark: SparkSession, source_dir: str, rules: RuleSet, work_dir: str,
                          file_glob: str = "*.parquet", available_now: bool = True, time_col: str = "loaded_at"):
    """Start the monitoring stream over Parquet files arriving in ``source_dir``."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(source_dir)
    # A micro-batch holds whatever the stream selects, so unread columns are left out here.
    stream = stream.select(*dict.fromkeys([time_col, *rule_columns(stream.columns, rules)]))
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: monitor_batch(spark, df, bid, rules, work_dir, time_col))
        .option("checkpointLocation", join_path(work_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compact_monitor_keys(spark: SparkSession, work_dir: str) -> None:
    """Merge the stored key counts into one set of files, which later batches read instead.

    The newest batch is left out, as it may still be replayed; the stream may
    go on meanwhile. Merged files stay for their readers; the owner of
    ``work_dir`` removes them.
    """
    keys_dir = join_path(work_dir, "keys")
    newest = spark.read.parquet(join_path(keys_dir, "table")).agg(F.max("batch_id")).first()[0]
    if not newest:
        return
    merged = stored_rows(spark, keys_dir, before=newest).groupBy("load_date", "key").agg(F.sum("n").alias("n"))
    target = join_path(keys_dir, "merged", f"until_batch={newest - 1}")
    merged.repartitionByRange("load_date", "key").sortWithinPartitions("load_date").write.mode("overwrite").parquet(target)


def read_monitor_results(spark: SparkSession, work_dir: str) -> DataFrame:
    """The per-day result table the monitor maintains."""
    return spark.read.parquet(join_path(work_dir, "per_day")).select(*RESULT_COLUMNS)
