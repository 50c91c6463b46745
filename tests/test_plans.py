"""Physical plans keep the properties the design relies on."""

from __future__ import annotations

import os
import re

import pytest

from qualm.operators import remediate
from qualm.plans import queries
from qualm.sources.tables import read_deals, read_ruleset

from helpers import base_row, deals_frame, sample_rules


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", ["scorecard", "accuracy_by_rule", "uniqueness_profile", "flag_duplicates",
                                  "invalid_examples"])
def test_long_notes_are_never_read_when_unused(spark, folder, name):
    assert "notes" not in _plan(getattr(queries, name)(spark, folder)), name


def test_uniqueness_reads_two_columns(spark, folder, capsys):
    queries.uniqueness_profile(spark, folder).explain(mode="formatted")
    assert "ReadSchema: struct<company_name:string,date_sourced:string>" in capsys.readouterr().out


def test_profile_aggregate_is_partial_before_exchange(spark, folder):
    plan = _plan(queries.scorecard(spark, folder))
    assert "partial_count" in plan
    assert "CartesianProduct" not in plan


def test_first_k_examples_use_partial_group_limit(spark, folder):
    plan = queries.invalid_examples(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_deduplication_combines_map_side(spark, folder):
    plan = _plan(queries.deduplicate(spark, folder))
    assert "partial_min_by" in plan


def test_merging_sorts_plain_values(spark, folder):
    """Rows are sorted before they are merged; each value's place is added to it only afterwards."""
    merged = remediate.merge_records(read_deals(spark, folder), read_ruleset(spark, folder))
    assert "partial_min(CASE WHEN isnotnull(" in _plan(merged)


def test_rule_literals_not_joins(spark, folder):
    plan = _plan(queries.consistency_by_field(spark, folder))
    assert "Join" not in plan


def test_history_computes_cleaned_values_outside_lambdas(spark):
    """Inside a lambda's array each value would be computed again at every use."""
    deals = deals_frame(spark, [base_row(1), base_row(2, city=" Town ")])
    assert "filter(" not in _plan(remediate.change_history(deals, sample_rules()))


@pytest.mark.parametrize("clean", [remediate.remediate_with_counts, remediate.remediate_counting_changes])
def test_cleaning_is_small_enough_to_be_compiled(spark, folder, capsys, clean):
    """Java interprets methods of more than 8,000 bytes, which takes several times as long."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans have no code yet
    try:
        clean(read_deals(spark, folder), read_ruleset(spark, folder)).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_counting_changes_never_writes_numbers_as_text(spark, folder):
    """Cleaning only turns NaN into null, so numbers need no comparison of their text."""
    counted = remediate.remediate_counting_changes(read_deals(spark, folder), read_ruleset(spark, folder))
    assert not re.search(r"cast\(\w+_usd#\d+ as string\)", _plan(counted))
