"""Edge rows: each hand-built case checks one documented behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import base_row, deals_frame, sample_rules
from qualm.operators import profile, remediate, score, validate

RULES = sample_rules()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_padded_alias_is_inconsistent_then_standardised_and_logged(spark):
    deals = deals_frame(spark, [base_row(1, industry=" HC ")])
    cons = by(profile.consistency_by_field(deals, RULES), "field")
    assert cons["industry"]["valid"] == 0
    result = remediate.remediate(deals, RULES)
    assert one(result.cleaned.select("industry"))["industry"] == "Healthcare"
    log = {(r["step"], r["field"]): r["records"] for r in result.log.collect()}
    assert log[("whitespace_trim", "industry")] == 1
    assert log[("industry_standardization", "industry")] == 1


def test_padded_allowed_value_is_consistent_but_nonstandard(spark):
    deals = deals_frame(spark, [base_row(1, industry=" Healthcare ")])
    assert by(profile.consistency_by_field(deals, RULES), "field")["industry"]["valid"] == 1
    ns = profile.nonstandard_values(deals, RULES).where("field = 'industry'").collect()
    assert [r["value"] for r in ns] == [" Healthcare "]


def test_blank_industry(spark):
    deals = deals_frame(spark, [base_row(1, industry="  ")])
    comp = by(profile.completeness_by_field(deals, RULES), "field")
    assert comp["industry"]["missing"] == 1
    assert by(profile.consistency_by_field(deals, RULES), "field")["industry"]["invalid"] == 1
    rec = one(score.record_scores(deals, RULES))
    assert rec["completeness"] == 100.0
    assert one(remediate.remediate(deals, RULES).cleaned.select("industry"))["industry"] is None


def test_unknown_spelling_is_title_cased_and_stays_inconsistent(spark):
    deals = deals_frame(spark, [base_row(1, industry="bio-tech", deal_stage="o'neil 3d")])
    cleaned = remediate.remediate(deals, RULES).cleaned
    r = one(cleaned.select("industry", "deal_stage"))
    assert (r["industry"], r["deal_stage"]) == ("Bio-Tech", "O'Neil 3D")
    assert by(profile.consistency_by_field(cleaned, RULES), "field")["industry"]["valid"] == 0


def test_null_email(spark):
    deals = deals_frame(spark, [base_row(1, contact_email=None)])
    acc = by(profile.accuracy_by_rule(deals, RULES), "rule")
    assert acc["email_format"]["checked"] == 0
    assert acc["email_format"]["accuracy_pct"] == 0.0
    assert one(score.record_scores(deals, RULES))["accuracy"] == 100.0
    log = {r["step"]: r["records"] for r in remediate.remediation_log(deals, RULES).collect()}
    assert log["email_validation_flag"] == 0


def test_space_in_email_fails_pattern_but_passes_loose_shape(spark):
    deals = deals_frame(spark, [base_row(1, contact_email="a b@c.de")])
    assert by(profile.accuracy_by_rule(deals, RULES), "rule")["email_format"]["invalid"] == 1
    assert validate.loose_email_rows(deals, RULES).count() == 0


@pytest.mark.parametrize("revenue", [1_000_000.0, 200_000_000.0])
def test_revenue_bounds_are_in_range(spark, revenue):
    deals = deals_frame(spark, [base_row(1, revenue_usd=revenue, ebitda_usd=1.0)])
    assert validate.revenue_outlier_rows(deals, RULES).count() == 0
    assert one(remediate.flag_financials(deals, RULES))["financial_flag"] == ""


def test_both_financial_codes_revenue_first(spark):
    deals = deals_frame(spark, [base_row(1, revenue_usd=3e8, ebitda_usd=-1.0)])
    assert one(remediate.flag_financials(deals, RULES))["financial_flag"] == "REVENUE_OUTLIER|NEGATIVE_EBITDA"


def test_zero_revenue_negative_ebitda(spark):
    deals = deals_frame(spark, [base_row(1, revenue_usd=0.0, ebitda_usd=-1.0)])
    assert one(validate.negative_ebitda_rows(deals, RULES))["ebitda_margin_pct"] is None
    flags = one(profile.rule_flags(deals, RULES))
    assert flags["ebitda_vs_revenue"] is False and flags["revenue_range"] is False


def test_nan_revenue_is_missing_not_an_outlier(spark):
    deals = deals_frame(spark, [base_row(1, revenue_usd=float("nan"))])
    assert validate.revenue_outlier_rows(deals, RULES).count() == 0
    assert by(profile.completeness_by_field(deals, RULES), "field")["revenue_usd"]["missing"] == 1
    assert one(remediate.remediate(deals, RULES).cleaned.select("revenue_usd"))["revenue_usd"] is None


def test_date_flag_precedence(spark):
    deals = deals_frame(spark, [base_row(1, date_sourced="2030-01-02", date_reviewed="2030-01-01")])
    assert one(remediate.flag_dates(deals, RULES))["date_flag"] == "INVALID_SEQUENCE"
    assert one(remediate.flag_dates(deals, RULES, future_first=True))["date_flag"] == "FUTURE_DATE"


def test_unparseable_sourcing_date(spark):
    deals = deals_frame(spark, [base_row(1, date_sourced="not a date", date_reviewed="2020-01-01")])
    assert by(profile.completeness_by_field(deals, RULES), "field")["date_sourced"]["populated"] == 1
    flags = one(profile.rule_flags(deals, RULES))
    assert flags["date_sequence_sourced_reviewed"] and flags["no_future_dates"]
    assert one(remediate.remediate(deals, RULES).cleaned.select("date_sourced"))["date_sourced"] is None


@pytest.mark.parametrize("text", ["2024/05/18", "11/26/2025", "2023-9-16", "2023-02-30", "TBD"])
def test_other_date_forms_are_coerced_to_null(spark, text):
    deals = deals_frame(spark, [base_row(1, stage_date=text)])
    assert one(remediate.coerce_dates(deals, RULES).select("stage_date"))["stage_date"] is None


def test_case_and_padding_variants_are_one_company(spark):
    rows = [base_row(1, company_name="Acme"), base_row(2, company_name=" ACME "), base_row(3, company_name="acme")]
    deals = deals_frame(spark, rows)
    assert one(profile.uniqueness_profile(deals, RULES))["duplicate_records"] == 3
    crit = one(profile.critical_scorecard(deals, RULES))
    assert crit["uniqueness_pct"] == round(100 * (3 - 2) / 3, 1)
    kept = remediate.deduplicate(deals, RULES).collect()
    assert [r["row_id"] for r in kept] == [1]
    flags = {r["row_id"]: r["is_duplicate"] for r in remediate.flag_duplicates(deals, RULES).collect()}
    assert flags == {1: False, 2: True, 3: True}


def test_null_names_with_null_dates_are_duplicates(spark):
    rows = [base_row(1, company_name=None, date_sourced=None), base_row(2, company_name=None, date_sourced=None)]
    deals = deals_frame(spark, rows)
    assert one(profile.uniqueness_profile(deals, RULES))["duplicate_records"] == 2
    assert profile.duplicate_rows(deals, RULES).count() == 2


def test_ties_round_to_even(spark):
    # 13 of 16 populated is 81.25 percent, which rounds to 81.2.
    rows = [base_row(i, focus_area=None if i > 13 else "Home Care") for i in range(1, 17)]
    deals = deals_frame(spark, rows)
    assert by(profile.completeness_by_field(deals, RULES), "field")["focus_area"]["completeness_pct"] == 81.2


def test_trimming_is_idempotent_and_keeps_inner_space(spark):
    deals = deals_frame(spark, [base_row(1, company_name="  Acme  Co\t", notes="  ")])
    once = remediate.trim_strings(deals)
    twice = remediate.trim_strings(once)
    assert once.collect() == twice.collect()
    r = one(once.select("company_name", "notes"))
    assert (r["company_name"], r["notes"]) == ("Acme  Co", None)


def test_scores_survive_repartitioning(spark):
    rows = [base_row(i, company_name=f"C{i % 5}", industry=["Healthcare", "hc", None][i % 3]) for i in range(1, 60)]
    deals = deals_frame(spark, rows)
    a = score.scorecard(deals, RULES).collect()
    b = score.scorecard(deals.repartition(7), RULES).collect()
    assert a == b


def test_empty_table(spark):
    deals = deals_frame(spark, [base_row(1)]).where(F.lit(False))
    card = one(score.grouped_scorecard(deals, RULES))
    assert card["total_records"] == 0
    assert card["completeness"] is None and card["uniqueness"] == 100.0
