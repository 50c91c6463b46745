"""Published per-field counts roll up to the published table scores:
91.6 for the raw table (525 rows) and 97.7 for the cleaned one (500 rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import TIERS, sample_rules
from qualm.operators.checks import composite, dimension_columns, uniqueness_pct

RULES = sample_rules()
COMPLETENESS_FIELDS = [f for f, _ in TIERS]
CATEGORIES = ["industry", "focus_area", "deal_type", "deal_stage", "source"]
RULE_ORDER = ["email_format", "date_sequence_sourced_reviewed", "no_future_dates", "ebitda_vs_revenue", "revenue_range"]


def _counts_row(spark, total, populated, consistency, accuracy):
    """A one-row frame shaped like the profile aggregate, from published counts."""
    values = {"total": total}
    for f, p in zip(COMPLETENESS_FIELDS, populated, strict=True):
        values[f"pop_{f}"] = p
    for f, (valid, nn) in zip(CATEGORIES, consistency, strict=True):
        values[f"valid_{f}"], values[f"nn_{f}"] = valid, nn
    for r, (ok, chk) in zip(RULE_ORDER, accuracy, strict=True):
        values[f"ok_{r}"], values[f"chk_{r}"] = ok, chk
    return spark.createDataFrame([tuple(values.values())], ", ".join(f"{k} bigint" for k in values))


def _scores(spark, total, populated, consistency, accuracy, duplicates):
    counts = _counts_row(spark, total, populated, consistency, accuracy)
    columns = COMPLETENESS_FIELDS + CATEGORIES + ["contact_email", "date_sourced", "date_reviewed", "stage_date",
                                                  "revenue_usd", "ebitda_usd"]
    dims = dimension_columns(counts, RULES, list(dict.fromkeys(columns)))
    u = uniqueness_pct(F.lit(total), F.lit(duplicates))
    return counts.select(
        composite(dims["completeness"], dims["consistency"], dims["accuracy"], u).alias("composite"),
        dims["completeness"].alias("completeness"),
        dims["consistency"].alias("consistency"),
        dims["accuracy"].alias("accuracy"),
        u.alias("uniqueness"),
    ).first()


def test_raw_rollup(spark):
    # Completeness fields in report order; nine are full.
    populated = [525, 525, 525, 525, 525, 525, 525, 448, 525, 478, 448, 446, 525, 425]
    r = _scores(
        spark, 525, populated,
        [(400, 525), (415, 448), (440, 525), (437, 525), (448, 525)],
        [(396, 425), (525, 525), (501, 525), (525, 525), (515, 525)],
        duplicates=50,
    )
    assert (r["completeness"], r["consistency"], r["accuracy"], r["uniqueness"]) == (94.8, 84.2, 97.3, 90.5)
    assert r["composite"] == 91.6


def test_cleaned_rollup(spark):
    populated = [500, 500, 500, 500, 500, 500, 500, 426, 500, 455, 426, 422, 500, 402]
    r = _scores(
        spark, 500, populated,
        [(500, 500), (426, 426), (500, 500), (500, 500), (500, 500)],
        [(373, 402), (500, 500), (479, 500), (500, 500), (490, 500)],
        duplicates=0,
    )
    assert (r["completeness"], r["consistency"], r["accuracy"], r["uniqueness"]) == (94.7, 100.0, 97.3, 100.0)
    assert r["composite"] == 97.7
