"""Streams resume from their checkpoint and end equal to the batch result.

Deals arrive in two files; the stream is run, stopped, and started again
after the second file lands.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import rows_of
from qualm.functions import norm_key
from qualm.operators.score import grouped_scorecard
from qualm.plans import queries
from qualm.sources.tables import read_ruleset
from qualm.streaming.dedup import compact_dedup_table, read_dedup_table, start_dedup_stream
from qualm.streaming.monitor import RESULT_COLUMNS, compact_monitor_keys, monitor_batch, read_monitor_results, start_quality_monitor


def _two_arrivals(data_root):
    table = pq.read_table(os.path.join(data_root, "sf0.001", "deals.parquet"))
    src = tempfile.mkdtemp(prefix="qualm-stream-src-")
    half = table.num_rows // 2
    # The later file holds lower row ids, so late rows must replace kept ones.
    first, second = table.slice(half), table.slice(0, half)
    return src, first, second


def _run_twice(spark, start, src, first, second, work):
    pq.write_table(first, os.path.join(src, "part-1.parquet"))
    start(src, work).awaitTermination()
    pq.write_table(second, os.path.join(src, "part-2.parquet"))
    start(src, work).awaitTermination()


def test_monitor_equals_batch_scorecards(spark, data_root):
    rules = read_ruleset(spark, os.path.join(data_root, "sf0.001"))
    src, first, second = _two_arrivals(data_root)
    work = tempfile.mkdtemp(prefix="qualm-monitor-")
    _run_twice(spark, lambda s, w: start_quality_monitor(spark, s, rules, w), src, first, second, work)
    streamed = read_monitor_results(spark, work)
    deals = spark.read.parquet(src).withColumn("load_date", F.to_date("loaded_at"))
    batch = grouped_scorecard(deals, rules, ["load_date"]).select(*RESULT_COLUMNS)
    assert rows_of(streamed.collect()) == rows_of(batch.collect())


def test_monitor_adds_to_stored_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rules = read_ruleset(spark, folder)
    deals = spark.read.parquet(os.path.join(folder, "deals.parquet"))
    # Every part repeats records of the others, on the same days; some records have no load time.
    parts = [deals.where(F.col("row_id") % 3 != k) for k in range(3)]
    parts[1] = parts[1].unionByName(deals.limit(5).withColumn("loaded_at", F.lit(None).cast(deals.schema["loaded_at"].dataType)))
    work = tempfile.mkdtemp(prefix="qualm-monitor-merge-")
    for batch_id, part in enumerate(parts):
        monitor_batch(spark, part, batch_id, rules, work)
        compact_monitor_keys(spark, work)
    monitor_batch(spark, parts[2], 2, rules, work)  # a replay after the merge
    monitor_batch(spark, deals.limit(0), 3, rules, work)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2]).where("loaded_at is not null")
    expected = grouped_scorecard(everything.withColumn("load_date", F.to_date("loaded_at")), rules, ["load_date"])
    assert rows_of(read_monitor_results(spark, work).collect()) == rows_of(expected.select(*RESULT_COLUMNS).collect())


def test_dedup_stream_keeps_lowest_row_per_key(spark, data_root):
    rules = read_ruleset(spark, os.path.join(data_root, "sf0.001"))
    src, first, second = _two_arrivals(data_root)
    work = tempfile.mkdtemp(prefix="qualm-dedup-")
    _run_twice(spark, lambda s, w: start_dedup_stream(spark, s, rules, w), src, first, second, work)
    kept = read_dedup_table(spark, work)
    deals = spark.read.parquet(src)
    best = (
        deals.groupBy(norm_key("company_name").alias("k"), F.col("date_sourced").alias("d"))
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id")
    )
    expected = rows_of(deals.join(best, "row_id", "left_semi").select(*kept.columns).collect())
    assert rows_of(kept.collect()) == expected

    def files():
        return {p: p.stat().st_mtime_ns for p in Path(work, "table").rglob("*.parquet")}

    before = files()
    pq.write_table(first.slice(0, 3), os.path.join(src, "part-3.parquet"))  # known records: nothing new is kept
    start_dedup_stream(spark, src, rules, work).awaitTermination()
    after = files()
    assert before.items() < after.items()  # a later batch leaves earlier files untouched
    compact_dedup_table(spark, work)
    assert files() == after and rows_of(read_dedup_table(spark, work).collect()) == expected
    lower = dict(first.slice(0, 1).to_pylist()[0], row_id=-5)
    pq.write_table(pa.Table.from_pylist([lower], first.schema), os.path.join(src, "part-4.parquet"))
    start_dedup_stream(spark, src, rules, work).awaitTermination()
    got = read_dedup_table(spark, work)
    assert got.count() == len(expected) and got.where("row_id = -5").count() == 1


def test_replayed_batches_change_nothing(spark, data_root):
    from qualm.streaming.dedup import keyed_rows, upsert_batch

    folder = os.path.join(data_root, "sf0.001")
    rules = read_ruleset(spark, folder)
    deals = spark.read.parquet(os.path.join(folder, "deals.parquet"))
    first, second = deals.where("row_id % 2 = 0"), deals.where("row_id % 2 = 1")

    work = tempfile.mkdtemp(prefix="qualm-monitor-replay-")
    for batch_id, batch in [(0, first), (1, second), (1, second)]:
        monitor_batch(spark, batch, batch_id, rules, work)
    expected = grouped_scorecard(deals.withColumn("load_date", F.to_date("loaded_at")), rules, ["load_date"])
    assert rows_of(read_monitor_results(spark, work).collect()) == rows_of(expected.select(*RESULT_COLUMNS).collect())

    work = tempfile.mkdtemp(prefix="qualm-dedup-replay-")

    upsert_batch(keyed_rows(first, rules), 0, work)
    upsert_batch(keyed_rows(deals, rules), 1, work)
    upsert_batch(keyed_rows(deals, rules), 1, work)
    kept = read_dedup_table(spark, work)
    assert kept.count() == keyed_rows(deals, rules).count()


def test_streams_read_a_table_of_one_file_or_many(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="qualm-stream-parts-")
    for name in ("domains", "field_tiers", "synonyms", "deals"):
        table = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    Path(folder, "deals.parquet.old").mkdir()  # a neighbour that is not the table
    pq.write_table(pa.table({"x": [1]}), os.path.join(folder, "deals.parquet.old", "part-1.parquet"))
    for query in (queries.dedup_stream, queries.quality_monitoring_stream):
        expected = rows_of(query(spark, small).collect())
        assert expected and rows_of(query(spark, folder).collect()) == expected
