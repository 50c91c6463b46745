"""Queries without reference SQL, checked against plain-Python versions of
the same rules (pandas over the collected test tables) or against
already-checked queries run group by group."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from qualm.functions.text import WHITE_SPACE_CHARS
from qualm.operators import profile, remediate, score
from qualm.plans import queries
from qualm.sources.tables import read_deals, read_ruleset

FOLDERS = ["sf0.01", "odd"]
TEXT_DATES = ("date_sourced", "date_reviewed", "stage_date")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def py_strip(v):
    return None if v is None else v.strip(WHITE_SPACE_CHARS)


def py_title(k: str) -> str:
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), k.lower())


def py_iso(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def py_num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _records(df):
    return [r.asDict() for r in df.collect()]


def py_synonyms(rules):
    """field -> alias -> canonical of a rule set whose synonyms are a table."""
    if not hasattr(rules, "_tests_synonyms"):
        maps = {}
        for r in sorted(rules.synonyms.collect()):
            maps.setdefault(r["field"], {}).setdefault(r["alias"], r["canonical"])
        object.__setattr__(rules, "_tests_synonyms", maps)
    return rules._tests_synonyms


def py_standardize(rules, field, v):
    k = (py_strip(v) or "").lower() if v is not None else ""
    if k in py_synonyms(rules).get(field, {}):
        return py_synonyms(rules)[field][k]
    return py_title(k) if k else None


def py_remediate(rows, rules, as_of):
    as_of = dt.date.fromisoformat(as_of)
    text = [c for c, v in rows[0].items() if isinstance(v, str) or v is None]
    staged = []
    for r in rows:
        r = dict(r)
        for c in r:
            if c in text and c not in ("row_id",) and (r[c] is None or isinstance(r[c], str)):
                s = py_strip(r[c])
                r[c] = s if s else None
        for f in rules.standardized_fields:
            r[f] = None if r[f] is None else py_standardize(rules, f, r[f])
        staged.append(r)
    best = {}
    for r in staged:
        key = ((r["company_name"] or "").lower(), r["date_sourced"])
        if key not in best or r["row_id"] < best[key]["row_id"]:
            best[key] = r
    out = []
    for r in best.values():
        r = dict(r)
        for c in TEXT_DATES:
            r[c] = r[c] if py_iso(r[c]) else None
        for c in ("revenue_usd", "ebitda_usd", "deal_size_usd"):
            r[c] = py_num(r[c])
        ds, dr = py_iso(r["date_sourced"]), py_iso(r["date_reviewed"])
        dates = [py_iso(r[c]) for c in TEXT_DATES if py_iso(r[c])]
        if ds and dr and dr < ds:
            r["date_flag"] = "INVALID_SEQUENCE"
        elif dates and max(dates) > as_of:
            r["date_flag"] = "FUTURE_DATE"
        else:
            r["date_flag"] = ""
        codes = []
        if r["revenue_usd"] is not None and (r["revenue_usd"] > 2e8 or r["revenue_usd"] < 1e6):
            codes.append("REVENUE_OUTLIER")
        if r["ebitda_usd"] is not None and r["ebitda_usd"] < 0:
            codes.append("NEGATIVE_EBITDA")
        r["financial_flag"] = "|".join(codes)
        out.append(r)
    return out


def test_remediation_matches_plain_python(spark, folder):
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    expected = py_remediate(_records(deals), rules, rules.as_of)
    got = remediate.remediate(deals, rules).cleaned
    cols = got.columns
    assert rows_of(got.collect()) == rows_of([tuple(r[c] for c in cols) for r in expected])


def test_log_matches_plain_python(spark, folder):
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    rows = _records(deals)
    log = {(r["step"], r["field"]): r["records"] for r in remediate.remediation_log(deals, rules).collect()}
    text = [f.name for f in deals.schema.fields if f.dataType.simpleString() == "string"]
    for c in text:
        changed = sum((r[c] or "") != (py_strip(r[c]) or "") for r in rows)
        assert log.get(("whitespace_trim", c), 0) == changed, c
    for f in rules.standardized_fields:
        changed = 0
        for r in rows:
            trimmed = py_strip(r[f]) or None
            after = py_standardize(rules, f, trimmed) if trimmed else None
            changed += (trimmed or "") != (after or "")
        assert log[(f"{f}_standardization", f)] == changed, f
    email = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")
    flagged = sum(1 for r in rows if py_strip(r["contact_email"]) and not email.fullmatch(py_strip(r["contact_email"])))
    assert log[("email_validation_flag", "contact_email")] == flagged
    cleaned = py_remediate(rows, rules, rules.as_of)
    assert log[("duplicate_flagging", "company_name+date_sourced")] == len(rows) - len(cleaned)
    assert log[("date_validation_flag", "dates")] == sum(r["date_flag"] != "" for r in cleaned)
    assert log[("financial_outlier_flag", "financials")] == sum(r["financial_flag"] != "" for r in cleaned)
    seqs = sorted(r["seq"] for r in remediate.remediation_log(deals, rules).collect())
    assert seqs == list(range(1, len(seqs) + 1))


def test_standardize_and_changes_match_plain_python(spark, folder):
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    rows = _records(deals)
    got = {r["row_id"]: r for r in queries.standardize_categories(spark, folder).collect()}
    for r in rows:
        for f in rules.standardized_fields:
            assert got[r["row_id"]][f] == py_standardize(rules, f, r[f]), (f, r[f])
    changes = {}
    for r in rows:
        for f in rules.standardized_fields:
            after = py_standardize(rules, f, r[f])
            if (r[f] or "") != (after or ""):
                key = (f, r[f], after)
                changes[key] = changes.get(key, 0) + 1
    got_changes = {(r["field"], r["value_before"], r["value_after"]): r["records"]
                   for r in remediate.standardization_changes(deals, rules).collect()}
    assert got_changes == changes


def test_unmapped_values_match_plain_python(spark, folder):
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    counts = {}
    for r in _records(deals):
        for f in rules.standardized_fields:
            if r[f] is None:
                continue
            k = py_strip(r[f]).lower()
            if k and k not in py_synonyms(rules).get(f, {}):
                counts[(f, k)] = counts.get((f, k), 0) + 1
    got = {(r["field"], r["value_key"]): r for r in remediate.unmapped_category_values(deals, rules).collect()}
    assert {k: v["records"] for k, v in got.items()} == counts
    for (f, k), r in got.items():
        assert r["standardized"] == py_title(k)
        assert r["in_domain"] == (py_title(k) in rules.domains.get(f, ()))


@pytest.mark.parametrize("name, group", [("scorecard_by_owner", "deal_owner"), ("scorecard_by_month", "month")])
def test_grouped_scorecards_equal_per_group_scorecards(spark, folder, name, group):
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    if group == "deal_owner":
        keyed = deals.withColumn("_g", F.nullif(F.btrim("deal_owner", F.lit(WHITE_SPACE_CHARS)), F.lit("")))
    else:
        keyed = deals.withColumn(
            "_g", F.when(F.col("date_sourced").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
                         & F.try_to_date("date_sourced", "yyyy-MM-dd").isNotNull(), F.substring("date_sourced", 1, 7))
        )
    got = {r[group]: r for r in getattr(queries, name)(spark, folder).collect()}
    groups = [r["_g"] for r in keyed.select("_g").distinct().collect()]
    assert set(got) == set(groups)
    for g in groups[:12]:
        part = keyed.where(F.col("_g").eqNullSafe(F.lit(g))).drop("_g")
        card = score.scorecard(part, rules).first().asDict()
        assert {k: got[g][k] for k in card} == card, g
        assert got[g]["total_records"] == part.count()


def test_completeness_by_owner_equals_per_owner_profile(spark, folder):
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    got = queries.completeness_by_owner(spark, folder)
    owner = "Marlo Vistelle"
    mine = {r["field"]: r for r in got.where(F.col("deal_owner") == owner).collect()}
    part = deals.where(F.btrim("deal_owner", F.lit(WHITE_SPACE_CHARS)) == owner)
    for r in profile.completeness_by_field(part, rules).collect():
        assert (mine[r["field"]]["populated"], mine[r["field"]]["completeness_pct"]) == (r["populated"],
                                                                                      r["completeness_pct"])


def test_approx_distinct_within_five_percent(spark, folder):
    deals = read_deals(spark, folder)
    approx = {r["column_name"]: r["approx_distinct"] for r in profile.approx_distinct_values(deals).collect()}
    pdf = deals.toPandas()
    for c in deals.columns:
        exact = pdf[c].dropna().nunique()
        assert abs(approx[c] - exact) <= 0.05 * exact, c


def test_quantiles_rank_error(spark, folder):
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    s = pd.Series([r[0] for r in score.record_scores(deals, rules).select("quality_score").collect()]).dropna()
    n = len(s)
    for r in score.score_quantiles(score.with_record_scores(deals, rules)).collect():
        q, v = r["quantile"], r["value"]
        assert (s <= v).sum() >= (q - 0.01) * n
        assert (s >= v).sum() >= (1 - q - 0.01) * n


def _cell(v):
    return "" if v is None else ("nan" if isinstance(v, float) and math.isnan(v) else v)


def test_until_stable_matches_plain_python(spark, data_root):
    import tempfile

    from qualm.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    current = _records(deals)
    expected = []
    for n in range(1, 10):
        out = py_remediate(current, rules, rules.as_of)
        before = {r["row_id"]: r for r in current}
        changed = sum(
            _cell(r[c]) != _cell(before[r["row_id"]][c]) for r in out for c in before[r["row_id"]]
        )
        expected.append((n, len(current), len(out), changed))
        current = [{k: v for k, v in r.items() if k not in ("date_flag", "financial_flag")} for r in out]
        if len(out) == expected[-1][1] and changed == 0:
            break
    got = jobs.remediate_until_stable(spark, deals, rules, tempfile.mkdtemp(prefix="qualm-stable-"))
    assert [tuple(r) for r in got.orderBy("pass").collect()] == expected


def test_source_system_scorecards_equal_each_source(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["source_system"]: r.asDict() for r in queries.scorecard_by_source_system(spark, folder).collect()}
    deals_card = queries.scorecard(spark, folder).first().asDict()
    export_card = queries.export_scorecard(spark, folder).first().asDict()
    assert {k: got["deals"][k] for k in deals_card} == deals_card
    assert {k: got["crm_export"][k] for k in export_card} == export_card


def test_weekly_accuracy_equals_accuracy_of_each_week(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    got = queries.accuracy_by_load_week(spark, folder)
    weeks = [r["load_week"] for r in got.select("load_week").distinct().orderBy("load_week").limit(3).collect()]
    for w in weeks:
        part = deals.where(F.to_date(F.date_trunc("week", "loaded_at")) == F.lit(w))
        expected = {r["rule"]: tuple(r) for r in profile.accuracy_by_rule(part, rules).collect()}
        mine = {r["rule"]: tuple(r)[1:] for r in got.where(F.col("load_week") == F.lit(w)).collect()}
        assert mine == expected, w


def test_document_groups_match_plain_python(spark, data_root):
    for name in ("sf0.01", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet"))
        groups = {}
        for r in docs.select("doc_id", "text").collect():
            key = py_strip(r["text"] or "").lower()
            groups.setdefault(key, []).append(r["doc_id"])
        expected = sorted(
            (min(ids), len(ids), tuple(sorted(ids))) for ids in groups.values() if len(ids) > 1
        )
        got = sorted(
            (r["first_doc_id"], r["occurrence_count"], tuple(r["doc_ids"]))
            for r in queries.document_duplicate_groups(spark, os.path.join(data_root, name)).collect()
        )
        assert got == expected, name


def test_events_null_profile_matches_pandas(spark, data_root):
    for name in ("sf0.01", "odd"):
        events = spark.read.parquet(os.path.join(data_root, name, "events.parquet"))
        pdf = events.toPandas()
        got = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in
               queries.events_null_profile(spark, os.path.join(data_root, name)).collect()}
        assert list(got) == list(pdf.columns)
        for c in pdf.columns:
            n = int(pdf[c].isna().sum())
            pct = round(n / len(pdf) * 100 * 10) / 10 if len(pdf) else None
            assert got[c] == (n, pct), (name, c)


def test_weekly_completeness_equals_completeness_of_each_week(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    got = queries.completeness_by_load_week(spark, folder)
    weeks = [r["load_week"] for r in got.select("load_week").distinct().orderBy("load_week").limit(2).collect()]
    for w in weeks:
        part = deals.where(F.to_date(F.date_trunc("week", "loaded_at")) == F.lit(w))
        expected = {r["field"]: (r["total"], r["populated"], r["completeness_pct"])
                    for r in profile.completeness_by_field(part, rules).collect()}
        mine = {r["field"]: (r["total"], r["populated"], r["completeness_pct"])
                for r in got.where(F.col("load_week") == F.lit(w)).collect()}
        assert mine == expected, w


def test_group_members_fold_back_into_groups(spark, folder):
    members = queries.duplicate_group_members(spark, folder)
    folded = members.groupBy("normalized_company", "date_sourced").agg(
        F.count(F.lit(1)).alias("occurrence_count"),
        F.array_join(F.sort_array(F.collect_list("deal_id")), ",").alias("deal_ids"),
    )
    assert rows_of(folded.collect()) == rows_of(queries.duplicate_groups(spark, folder).collect())
    assert members.where("occurrence_count < 2").count() == 0


def test_accuracy_by_intermediary_equals_accuracy_of_each_firm(spark, data_root):
    folder = os.path.join(data_root, "odd")
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    got = queries.accuracy_by_intermediary(spark, folder)
    firm = F.nullif(F.btrim("intermediary", F.lit(WHITE_SPACE_CHARS)), F.lit(""))
    for name in [None, "Sablecrest Capital"]:
        part = deals.where(firm.eqNullSafe(F.lit(name)))
        expected = {r["rule"]: tuple(r) for r in profile.accuracy_by_rule(part, rules).collect()}
        mine = {r["rule"]: tuple(r)[1:] for r in got.where(F.col("intermediary").eqNullSafe(F.lit(name))).collect()}
        assert mine == expected, name


def test_duplicate_rate_by_source_matches_plain_python(spark, folder):
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    rows = _records(deals)
    sizes = {}
    for r in rows:
        key = ((py_strip(r["company_name"]) or "").lower(), r["date_sourced"])
        sizes[key] = sizes.get(key, 0) + 1
    expected = {}
    for r in rows:
        src = py_standardize(rules, "source", r["source"]) if r["source"] is not None else None
        total, dups = expected.get(src, (0, 0))
        key = ((py_strip(r["company_name"]) or "").lower(), r["date_sourced"])
        expected[src] = (total + 1, dups + (sizes[key] > 1))
    got = {r["source"]: (r["total_records"], r["duplicate_records"])
           for r in queries.duplicate_rate_by_source(spark, folder).collect()}
    assert got == expected
