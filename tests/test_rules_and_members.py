"""Circular synonyms, members of repeated values, and the saved profile report."""

from __future__ import annotations

import collections
import glob
import json

from dataclasses import replace

import pytest

from helpers import base_row, deals_frame, sample_rules
from qualm.operators import remediate
from qualm.plans import jobs, queries
from qualm.ruleset import check_synonyms


def test_circular_synonyms_stop_repeated_cleaning_only(spark, tmp_path):
    circular = {"source": {"bnkr": "Banker", "banker": "Referral", "referral": "Banker"}}
    rules = replace(sample_rules(), synonyms=circular)
    deals = deals_frame(spark, [base_row(1, source="bnkr"), base_row(2, source="Referral")])
    with pytest.raises(ValueError, match="circular synonyms of source: banker -> referral"):
        jobs.remediate_until_stable(spark, deals, rules, str(tmp_path))
    assert {r.source for r in remediate.remediate(deals, rules).cleaned.collect()} == {"Banker"}
    check_synonyms(replace(rules, synonyms={"source": {"banker": "Banker", "bnkr": "Banker", "b": "Bnkr"}}).synonym_table(spark))


def test_many_synonyms(spark):
    """25,000 spellings are joined as a table; a repeated one takes the first canonical value in order."""
    known = spark.range(25_000).selectExpr("'source' AS field", "concat('made up ', id) AS alias", "concat('Source ', id % 7) AS canonical")
    known = known.union(known.selectExpr("field", "alias", "'Z' AS canonical")).union(known.selectExpr("'industry'", "alias", "'Education'"))
    deals = deals_frame(spark, [base_row(i, source=f" Made Up {i * 4999} ", industry="made up 3") for i in range(6)] + [base_row(9, source="odd one")])
    rules = replace(sample_rules(), synonyms=known)
    got = {r.row_id: (r.source, r.industry) for r in remediate.standardize_categories(deals, rules).collect()}
    assert got == {i: (f"Source {i * 4999 % 7}" if i * 4999 < 25_000 else None, "Education") for i in range(6)} | {9: ("Odd One", "Healthcare")}
    assert remediate.unmapped_category_values(deals, rules).where("field = 'source'").first().value_key == "odd one"


def test_members_of_repeated_texts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    groups = collections.defaultdict(set)
    for r in queries.document_duplicate_members(spark, folder).collect():
        groups[r["first_doc_id"]].add(r["doc_id"])
        assert r["occurrence_count"] > 1
    lists = {r["first_doc_id"]: set(r["doc_ids"]) for r in queries.document_duplicate_groups(spark, folder).collect()}
    assert groups == lists


def test_rows_of_repeated_deal_ids(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = {r["row_id"] for r in queries.repeated_deal_id_rows(spark, folder).collect()}
    assert rows == {i for r in queries.repeated_deal_ids(spark, folder).collect() for i in r["row_ids"]}
