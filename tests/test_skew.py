"""A key holding a third of all rows: results stay whole and the joins on the
key are split by adaptive execution instead of landing in one task."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from helpers import base_row, deals_frame, sample_rules
from qualm.operators import profile, remediate, validate

RULES = sample_rules()

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hot_table(spark, n=3000):
    # One placeholder company on one date holds a third of the rows.
    rows = [
        base_row(i, company_name=" Confidential " if i % 3 == 0 else f"Company {i % 700}",
                 date_sourced="2024-01-10" if i % 3 == 0 else f"2024-02-{1 + i % 28:02d}")
        for i in range(1, n + 1)
    ]
    return deals_frame(spark, rows).repartition(16)


def test_duplicate_rows_with_hot_key_are_whole_and_split(skew_session):
    deals = _hot_table(skew_session)
    out = profile.duplicate_rows(deals, RULES, hot_rows=500)
    rows = out.collect()
    hot = [r for r in rows if r["company_norm"] == "confidential"]
    assert len(hot) == 1000 and all(r["group_size"] == 1000 for r in hot)
    expected = profile.uniqueness_profile(deals, RULES).first()["duplicate_records"]
    assert len(rows) == expected
    assert rows_of(rows) == rows_of(profile.duplicate_rows(deals, RULES, hot_rows=10**9).collect())


def test_hot_rows_are_spread_over_tasks(skew_session):
    deals = _hot_table(skew_session)
    out = profile.duplicate_rows(deals, RULES, hot_rows=500)
    per_task = out.where("company_norm = 'confidential'").groupBy(F.spark_partition_id().alias("p")).count()
    counts = [r["count"] for r in per_task.collect()]
    assert sum(counts) == 1000 and max(counts) < 1000 / 2


def test_ship_before_order_with_hot_order(skew_session):
    lines = skew_session.createDataFrame(
        [(1, i, dt.datetime(2000, 1, 1 + i % 20)) for i in range(600)] + [(2, 1, dt.datetime(2000, 1, 1))],
        "l_orderkey bigint, l_linenumber int, l_shipdate timestamp_ntz",
    )
    orders = skew_session.createDataFrame(
        [(1, dt.datetime(2000, 1, 10)), (2, dt.datetime(1999, 1, 1)), (3, dt.datetime(2000, 1, 1))],
        "o_orderkey bigint, o_orderdate timestamp_ntz",
    )
    got = validate.ship_before_order_rows(lines, orders, hot_rows=100)
    plain = validate.ship_before_order_rows(lines, orders, hot_rows=10**9)
    assert rows_of(got.collect()) == rows_of(plain.collect())
    assert got.count() == sum(1 for i in range(600) if 1 + i % 20 < 10)


def test_dedup_with_hot_key_keeps_first_row(skew_session):
    deals = _hot_table(skew_session)
    kept = remediate.deduplicate(deals, RULES)
    first_hot = [r for r in kept.collect() if r["company_name"] == " Confidential "]
    assert [r["row_id"] for r in first_hot] == [3]
