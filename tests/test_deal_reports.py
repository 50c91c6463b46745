"""Merged records, stage history, funnel, dependencies and suggested synonyms against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
from dataclasses import replace

import pytest

from helpers import base_row, deals_frame, sample_rules
from qualm.functions.text import WHITE_SPACE_CHARS
from qualm.operators import dependencies, funnel, remediate, score, similar
from qualm.plans import jobs, queries
from qualm.sources.tables import read_deals, read_ruleset


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def deals(spark, folder):
    """Stored rows, and the same rows cleaned one by one (every row a deal of its own), both by row_id."""
    stored, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    rows = {r["row_id"]: r.asDict() for r in stored.collect()}
    alone = stored.withColumn("company_name", stored["row_id"].cast("string"))
    cleaned = {r["row_id"]: r.asDict() for r in remediate.remediate(alone, rules).cleaned.collect()}
    for i, row in cleaned.items():
        row["company_name"] = (rows[i]["company_name"] or "").strip(WHITE_SPACE_CHARS) or None
    return rows, cleaned


def same(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9)


def key_of(row):
    return (row["company_name"] or "").strip(WHITE_SPACE_CHARS).lower(), row["date_sourced"] and row["date_sourced"].strip(WHITE_SPACE_CHARS)


def test_merged_records(spark, folder, deals):
    rows, cleaned = deals
    groups = collections.defaultdict(list)
    for i in sorted(rows):
        company, date = key_of(rows[i])
        groups[company, date or None].append(cleaned[i])
    found = {r["row_id"]: r.asDict() for r in queries.golden_deals(spark, folder).collect()}
    assert set(found) == {g[0]["row_id"] for g in groups.values()}
    for group in groups.values():
        got, filled = found[group[0]["row_id"]], []
        assert got["records"] == len(group)
        for c in rows[group[0]["row_id"]]:
            at = next((i for i, r in enumerate(group) if r[c] is not None), 0)
            assert got[c] == (group[0] if c == "loaded_at" else group[at])[c], c
            filled += [c] if at and c != "loaded_at" else []
        assert got["filled"] == filled


def test_flags_follow_merged_values(spark):
    rows = [base_row(1, company_name="A", ebitda_usd=None, date_reviewed="unknown", revenue_usd=float("nan")),
            base_row(2, company_name=" a", ebitda_usd=-5.0, date_reviewed="2024-01-09", revenue_usd=3e8, loaded_at=None)]
    [got] = remediate.merge_records(deals_frame(spark, rows), sample_rules()).collect()
    assert (got.date_flag, got.financial_flag, got.records) == ("INVALID_SEQUENCE", "REVENUE_OUTLIER|NEGATIVE_EBITDA", 2)
    assert got.filled == ["date_reviewed", "revenue_usd", "ebitda_usd"]


def spells_of(records):
    """(spell, stage, from, to, records) of (loaded_at, row_id, stage) records."""
    spells = []
    for time, _, stage in sorted(records):
        if stage is not None:
            if not spells or spells[-1][0] != stage:
                spells.append([stage, time, 0])
            spells[-1][2] += 1
    ends = [s[1] for s in spells[1:]] + [None]
    return [(i, s[0], s[1], end, s[2]) for i, (s, end) in enumerate(zip(spells, ends), 1)]


def history(df):
    return {(r.deal_row_id, r.company_norm, r.date_key, r.spell, r.deal_stage, r.valid_from, r.valid_to, r.records) for r in df.collect()}


def test_stage_history(spark, folder, deals):
    rows, cleaned = deals
    groups = collections.defaultdict(list)
    for i, row in rows.items():
        groups[key_of(row)].append((row["loaded_at"], i, cleaned[i]["deal_stage"]))
    expected = {(min(r[1] for r in g), *key, *spell) for key, g in groups.items() for spell in spells_of(g)}
    found = queries.deal_stage_history(spark, folder)
    assert history(found) == expected and found.count() == len(expected)


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_stage_history_of_a_hot_deal(spark, parts):
    """One deal holds nearly all records and spans many ranges, some without any stage."""
    stages = [("Screened", "Declined", "Declined", None, "First Call")[(i * i // 7) % 5] if not 60 < i < 120 else None for i in range(300)]
    start = dt.datetime(2024, 1, 1)
    rows = [base_row(500 - i, company_name="Hot", deal_stage=s, loaded_at=start + dt.timedelta(hours=i // 2)) for i, s in enumerate(stages)]
    rows += [base_row(900 + i, company_name=f"Z{i}", deal_stage=None if i % 2 else "screening") for i in range(6)]
    expected = {(201, "hot", "2024-01-10", *s) for s in spells_of([(r["loaded_at"], r["row_id"], r["deal_stage"]) for r in rows[:300]])}
    expected |= {(900 + i, f"z{i}", "2024-01-10", 1, "Screened", dt.datetime(2024, 1, 11, 9), None, 1) for i in (0, 2, 4)}
    assert history(funnel.stage_history(deals_frame(spark, rows), sample_rules(), parts)) == expected


def test_funnel(spark, folder, deals):
    rows, _ = deals
    kept = [r.asDict() for r in queries.remediate_deals(spark, folder).collect()]
    expected = {("total", None, None): [0, None, 0, None]}
    for side, records in ((0, kept), (2, rows.values())):
        for r in records:
            for level, key in (("stage_source", (r["deal_stage"], r["source"])), ("stage", (r["deal_stage"], None)),
                               ("source", (None, r["source"])), ("total", (None, None))):
                sums = expected.setdefault((level, *key), [0, None, 0, None])
                sums[side] += 1
                size = r["deal_size_usd"]
                if size is not None and not math.isnan(size):
                    sums[side + 1] = (sums[side + 1] or 0.0) + size
    found = queries.funnel_report(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        assert all(same(a, b) for a, b in zip(r[3:], expected[tuple(r[:3])])), r


def test_funnel_without_deals(spark):
    [row] = funnel.funnel_report(deals_frame(spark, []), sample_rules()).collect()
    assert tuple(row) == ("total", None, None, 0, None, 0, None)


def test_dependencies(spark, folder):
    kept = [r.asDict() for r in queries.remediate_deals(spark, folder).collect()]
    found = {(r.determinant, r.dependent): r for r in queries.discover_dependencies(spark, folder).collect()}
    names = queries.CATEGORY_COLUMNS
    assert set(found) == {(a, b) for a in names for b in names if a != b}
    for (a, b), got in found.items():
        pairs = [(r[a], r[b]) for r in kept if r[a] is not None and r[b] is not None]
        by_value = collections.defaultdict(collections.Counter)
        for x, y in pairs:
            by_value[x][y] += 1
        conform = sum(max(c.values()) for c in by_value.values())
        most = max(collections.Counter(y for _, y in pairs).values(), default=0)
        assert (got.records, got.violations) == (len(pairs), len(pairs) - conform)
        assert same(got.strength, conform / len(pairs) if pairs else None) and same(got.baseline, most / len(pairs) if pairs else None)


def test_dependencies_without_common_records(spark):
    found = dependencies.dependencies(spark.createDataFrame([("x", None), (None, "y")], "a string, b string"), ["a", "b"])
    assert {tuple(r) for r in found.collect()} == {("a", "b", 0, 0, None, None), ("b", "a", 0, 0, None, None)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(rules, spark, field, value):
    known = [(r.alias, r.canonical) for r in rules.synonym_table(spark).where(f"field = '{field}'").collect()]
    known += [(v.lower(), v) for v in rules.domains.get(field, ())]
    return min(((edits(value, alias), canonical) for alias, canonical in known), default=(None, None))


def test_suggested_synonyms(spark, folder):
    rules = read_ruleset(spark, folder)
    found = queries.suggest_synonyms(spark, folder).collect()
    unknown = {(r.field, r.value_key, r.records) for r in queries.unmapped_category_values(spark, folder).collect()}
    assert {(r.field, r.value_key, r.records) for r in found} == unknown and len(found) == len(unknown)
    for r in found:
        assert (r.distance, r.suggestion) == closest(rules, spark, r.field, r.value_key), r


def test_suggestions_from_several_lists(spark, monkeypatch):
    monkeypatch.setattr(similar, "SPELLINGS_PER_ROW", 2)
    rules = replace(sample_rules(), domains={"industry": ("Éducation", "Healthcare")},
                    synonyms={"industry": {f"made up {i}": f"Sector {i % 3}" for i in range(20)}})
    values = ["éducatio", "MADE UP", "made upp 14", "x" * 5000, "healthcare"]
    found = similar.suggest_synonyms(deals_frame(spark, [base_row(i, industry=v, source=None) for i, v in enumerate(values)]), rules)
    got = {r.value_key: (r.distance, r.suggestion) for r in found.where("field = 'industry'").collect()}
    assert got == {v.lower(): closest(rules, spark, "industry", v.lower()) for v in values}
    assert {(r.distance, r.suggestion) for r in found.where("field = 'deal_stage'").collect()} == {(None, None)}


def test_scorecard_by_stage(spark, folder, deals):
    rows, cleaned = deals
    stored, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    found = {r.deal_stage: r for r in queries.scorecard_by_stage(spark, folder).collect()}
    sizes = collections.Counter(cleaned[i]["deal_stage"] for i in rows)
    assert {s: r.total_records for s, r in found.items()} == sizes
    for stage in [None, max(filter(None, sizes), key=sizes.get)]:
        ids = spark.createDataFrame([(i,) for i in rows if cleaned[i]["deal_stage"] == stage], "row_id long")
        if stage in sizes:
            assert tuple(found[stage])[2:] == tuple(score.scorecard(stored.join(ids, "row_id", "left_semi"), rules).first())


def test_scores_of_cleaned_rows(spark, folder):
    """Score queries clean only the columns they read; the figures are those of whole cleaned rows."""
    rules, cleaned = read_ruleset(spark, folder), queries.remediate_deals(spark, folder)
    assert tuple(queries.cleaned_scorecard(spark, folder).first()) == tuple(score.grouped_scorecard(cleaned, rules).first())
    phases = jobs.score_phases(score.with_record_scores(read_deals(spark, folder), rules), score.with_record_scores(cleaned, rules))
    want = {(r.phase, r.bin): r for r in score.score_histogram(phases).collect()}
    found = {(r.phase, r.bin): r for r in queries.score_histogram(spark, folder).collect()}
    assert set(found) == set(want) and all(same(a, b) for k in want for a, b in zip(found[k][2:], want[k][2:]))
