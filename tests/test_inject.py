"""Defect injection is reproducible, bounded and detected by the checks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from qualm.operators import inject
from conftest import rows_of
from qualm.operators.remediate import remediate
from qualm.plans import queries
from qualm.sources.tables import read_deals, read_ruleset


def test_nulls_are_reproducible_and_within_bounds(spark, data_root):
    deals = read_deals(spark, f"{data_root}/sf0.01")
    a = inject.inject_nulls(deals, seed=7)
    b = inject.inject_nulls(deals.repartition(5), seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    joined = deals.alias("d").join(a.alias("a"), "row_id")
    for col, rate in inject.DEFAULT_NULL_RATES.items():
        stats = joined.agg(
            F.count_if(F.col(f"d.{col}").isNotNull()).alias("m"),
            F.count_if(F.col(f"d.{col}").isNotNull() & F.col(f"a.{col}").isNull()).alias("k"),
            F.count_if(F.col(f"d.{col}").isNull() & F.col(f"a.{col}").isNotNull()).alias("revived"),
        ).first()
        assert stats["revived"] == 0
        share = stats["k"] / stats["m"]
        assert abs(share - rate) <= 4 * math.sqrt(rate * (1 - rate) / stats["m"]) + 0.001, col


def test_duplicates_are_bounded_new_and_keep_sourcing_date(spark, data_root):
    folder = f"{data_root}/sf0.01"
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    out = inject.inject_duplicates(deals, rules, seed=11)
    n = deals.count()
    copies = out.where("copy_of IS NOT NULL")
    k = copies.count()
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n) + 1
    assert out.where("copy_of IS NULL").count() == n
    assert copies.agg(F.min("row_id")).first()[0] > deals.agg(F.max("row_id")).first()[0]
    assert out.select("row_id").distinct().count() == n + k
    src = deals.select(F.col("row_id").alias("copy_of"), F.col("date_sourced").alias("src_date"))
    assert copies.join(src, "copy_of").where(~F.col("date_sourced").eqNullSafe(F.col("src_date"))).count() == 0


def test_recall_laws(spark, data_root):
    folder = f"{data_root}/sf0.001"
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    rows = {r["kind"]: r for r in inject.rule_recall(remediate(deals, rules).cleaned, rules, seed=3).collect()}
    assert rows["null_cell"]["recall"] == 1.0
    assert rows["duplicate_row"]["detected"] <= rows["duplicate_row"]["injected"]


def test_copies_get_unused_deal_ids(spark, data_root):
    rows = queries.inject_duplicates(spark, f"{data_root}/sf0.01").select("deal_id", "copy_of").collect()
    old = {r["deal_id"] for r in rows if r["copy_of"] is None}
    new = [r["deal_id"] for r in rows if r["copy_of"] is not None]
    assert new and len(set(new)) == len(new) and not old & set(new)


def test_variants_change_only_what_they_list(spark, data_root):
    folder = f"{data_root}/sf0.01"
    before = {r["row_id"]: r for r in queries.read_deals(spark, folder).collect()}
    after = queries.inject_variants(spark, folder).collect()
    column = {"stage_early": "stage_date", "stage_future": "stage_date", "revenue": "revenue_usd", "ebitda": "ebitda_usd",
              "email_at": "contact_email", "email_na": "contact_email", "phone_empty": "contact_phone",
              "phone_tbd": "contact_phone", "company_pad": "company_name", "contact_pad": "primary_contact"}
    assert len(after) == len(before)
    for r in after:
        touched = {column.get(kind, kind) for kind in r["defects"]}
        for c in before[r["row_id"]].asDict():
            if c not in touched:
                assert repr(r[c]) == repr(before[r["row_id"]][c])
    share = sum("industry" in r["defects"] for r in after) / sum(r["industry"] is not None for r in before.values())
    assert abs(share - 0.30) < 0.03
    assert all(500e6 <= r["revenue_usd"] <= 2e9 for r in after if "revenue" in r["defects"])
    assert rows_of(after) == rows_of(queries.inject_variants(spark, folder).collect())
