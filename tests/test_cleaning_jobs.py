"""Change history, merged CRMs, near-duplicate names, own rules and CSV input, each against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import random
from dataclasses import replace

import pytest

from conftest import normalise, rows_of
from helpers import base_row, deals_frame, sample_rules
from qualm.operators import profile, remediate, rules, similar
from qualm.operators.checks import quality_counts
from qualm.plans import queries
from qualm.sources.csv_files import read_csv_table
from qualm.sources.tables import DEAL_SCHEMA, read_deals, read_ruleset


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def by_id(df):
    return {r["row_id"]: {c: normalise(v) for c, v in r.asDict().items()} for r in df.collect()}


def test_history_leads_to_the_cleaned_rows(spark, folder):
    """Applying every change and removal to the stored rows gives what cleaning returns."""
    deals, own = read_deals(spark, folder), read_ruleset(spark, folder)
    rows, cleaned = by_id(deals), by_id(remediate.remediate(deals, own).cleaned)
    history = queries.change_history(spark, folder).collect()
    assert len({(h.row_id, h.field) for h in history}) == len(history)
    dropped = {h.row_id: h.kept_row_id for h in history if h.action == "dropped"}
    for h in history:
        if h.action == "changed":
            assert h.row_id not in dropped and h.kept_row_id is None and h.old_value != h.new_value
            assert rows[h.row_id][h.field] == h.old_value
            rows[h.row_id][h.field] = h.new_value
    assert set(rows) - set(dropped) == set(cleaned)
    key = lambda r: ((r["company_name"] or "").strip().lower(), r["date_sourced"])
    for i, kept in dropped.items():
        assert kept < i and kept in cleaned and key(rows[i])[0] == key(rows[kept])[0]
    for i, row in cleaned.items():
        assert {c: None if v == "nan" else v for c, v in rows[i].items()} == {c: row[c] for c in rows[i]}


def test_history_of_a_hot_key(spark):
    """A key with most rows is served from a broadcast; its removals are the same."""
    rows = [base_row(i, company_name="Confidential " if i % 3 else f"Company {i}") for i in range(1, 60)]
    deals = deals_frame(spark, rows)
    one, two = (rows_of(remediate.change_history(deals, sample_rules(), hot_rows=n).collect()) for n in (10, 10**6))
    assert one == two and sum(r[1] == "dropped" for r in one) == 39 and {r[5] for r in one if r[1] == "dropped"} == {1}


def test_merged_crms(spark, folder):
    merged = queries.consolidate_crms(spark, folder).collect()
    deals, export = read_deals(spark, folder), queries.ingest_crm_export(spark, folder)
    assert sum(r.records for r in merged) == deals.count() + export.count()
    own = read_ruleset(spark, folder)
    cleaned = by_id(remediate.remediate(deals, replace(own, future_dates_first=True)).cleaned)
    kept = {r.record_no: r for r in merged if r.source_system == "deals"}
    assert set(kept) == set(cleaned)
    for i, row in kept.items():
        assert all(normalise(row[c]) == v for c, v in cleaned[i].items() if c not in ("row_id", "loaded_at")), i
    others = [r for r in merged if r.source_system == "export"]
    assert others and not any(r.in_both for r in others)


def test_merge_order(spark):
    """The first table wins, then the lowest export, then the lowest record; nothing is merged in."""
    fields = "source_system string, export_id long, record_no long, company_name string, date_sourced string, date_reviewed string, "
    fields += "stage_date string, revenue_usd double, ebitda_usd double, contact_email string"
    row = lambda system, export, no, name, email=None: (system, export, no, name, "2030-01-02", "2030-01-01", None, None, None, email)
    a = spark.createDataFrame([row("deals", None, 9, " acme "), row("deals", None, 12, "ACME", "a@b.co")], fields)
    b = spark.createDataFrame([row("export", 1, 1, "Acme"), row("export", 2, 3, "Beta"), row("export", 1, 7, "beta "), row("export", 1, 8, "beta")], fields)
    own = replace(sample_rules(), future_dates_first=True)
    got = remediate.consolidate([a, b], own, ["export_id", "record_no"]).collect()
    assert sorted((r.source_system, r.export_id, r.record_no, r.records, r.in_both, r.contact_email, r.date_flag) for r in got) == [
        ("deals", None, 9, 3, True, None, "FUTURE_DATE"), ("export", 1, 7, 3, False, None, "FUTURE_DATE")]


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_near_duplicate_names(spark):
    """All pairs, on names of few letters, so that many lie close together."""
    rng = random.Random(5)
    names = ["".join(rng.choice("ab é😀") for _ in range(rng.randrange(0, 7))) for _ in range(500)] + [None, "Q" * 3000, "q" * 2999]
    counts = collections.Counter(n.strip().lower() for n in names if n and n.strip())
    words = sorted(counts)
    want = {(a, b, counts[a], counts[b]) for i, a in enumerate(words) for b in words[i + 1 :] if one_apart(a, b)}
    got = [tuple(r) for r in similar.near_duplicate_names(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()]
    assert len(want) > 300 and len(got) == len(want) and set(got) == want


def test_near_duplicate_names_are_never_gathered(spark, folder):
    """A name has an entry for each character, so a table that looks small enough to broadcast is not."""
    pairs = similar.near_duplicate_names(spark.read.parquet(f"{folder}/deals.parquet"), "company_name")
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_rules_are_added_and_dropped(spark):
    deals = deals_frame(spark, [base_row(1), base_row(2, state="ZZ"), base_row(3, state=None, deal_size_usd=float("nan"))])
    states = spark.createDataFrame([("TX",), ("TX",), (None,)], "code string")
    own = sample_rules().without_rules("email_format", "revenue_range").with_rules(
        rules.listed_in("state_known", "state", states, "code"), rules.within("deal_size", "deal_size_usd", 1, 1e7),
        rules.within("elsewhere", "no_such_column", 1, 2))
    got = {r.rule: (r.checked, r.valid) for r in profile.accuracy_by_rule(deals, own).collect()}
    assert got == {"date_sequence_sourced_reviewed": (3, 3), "no_future_dates": (3, 3), "ebitda_vs_revenue": (3, 3),
                   "state_known": (3, 2), "deal_size": (3, 1)}
    assert [r.state_known for r in profile.rule_flags(deals, own).orderBy("row_id").collect()] == [True, False, True]
    replaced = own.with_rules(rules.within("deal_size", "deal_size_usd", 1, 1e9))
    assert quality_counts(deals, replaced).first()["ok_deal_size"] == 3 and len(replaced.accuracy_rules) == len(own.accuracy_rules)
    with pytest.raises(ValueError, match="email_format"):
        own.without_rules("email_format")


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "deals.csv").write_text("notes,row_id,other\nhello,7,x\n")
    assert read_csv_table(spark, str(tmp_path), DEAL_SCHEMA).collect() == [(7, "hello")]
