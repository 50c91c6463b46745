"""Accuracy rules: what a row must satisfy, as a list that callers extend or shorten.

A rule gives two boolean columns, whether a row is checked and whether it is
valid, or None where the table lacks the columns it reads. A rule that needs
another table joins it in ``prepare``. The deal rules are the default; see
``RuleSet.with_rules`` and ``RuleSet.without_rules``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import after, email_well_formed, iso_date, nan_to_null

if TYPE_CHECKING:
    from ..ruleset import RuleSet

Check = Callable[[DataFrame, "RuleSet"], "tuple[Column, Column] | None"]


@dataclass(frozen=True)
class AccuracyRule:
    """A named check. ``guarded`` rules score 0 instead of null when nothing is checked."""

    name: str
    check: Check
    guarded: bool = False
    prepare: Callable[[DataFrame], DataFrame] | None = None


def row_rule(name: str, columns: tuple[str, ...], fails: Callable[[RuleSet], Column], prepare: Callable[[DataFrame], DataFrame] | None = None
             ) -> AccuracyRule:
    """Checks every row; a row is invalid only where ``fails`` is true, so null passes. Tables without ``columns`` skip it."""

    def check(df: DataFrame, rules: RuleSet) -> tuple[Column, Column] | None:
        if not set(columns) <= set(df.columns):
            return None
        return F.lit(True), ~F.coalesce(fails(rules), F.lit(False))

    return AccuracyRule(name, check, prepare=prepare)


def not_after_audit(name: str, column: str) -> AccuracyRule:
    """The day of a date or time isn't after the audit date."""
    return row_rule(name, (column,), lambda rules: F.to_date(column) > F.lit(rules.as_of).cast("date"))


def within(name: str, column: str, low: float, high: float) -> AccuracyRule:
    """A number lies between two limits, both included; NaN passes."""
    return row_rule(name, (column,), lambda _: (F.col(column) < low) | (F.col(column) > high) & (F.col(column) == nan_to_null(F.col(column))))


def listed_in(name: str, column: str, table: DataFrame, key: str) -> AccuracyRule:
    """A value occurs in ``key`` of another table."""
    mark = f"_listed_{name}"

    def prepare(df: DataFrame) -> DataFrame:
        if column not in df.columns:
            return df
        known = table.select(F.col(key).alias(f"{mark}_key")).where(F.col(f"{mark}_key").isNotNull()).distinct()
        found = df.join(known, F.col(column) == F.col(f"{mark}_key"), "left")
        return found.withColumn(mark, F.col(f"{mark}_key").isNotNull()).drop(f"{mark}_key")

    return row_rule(name, (column,), lambda _: F.col(column).isNotNull() & ~F.col(mark), prepare)


def _email(df: DataFrame, rules: RuleSet) -> tuple[Column, Column] | None:
    """Non-null, non-empty e-mails, not stripped, are well formed."""
    em = rules.email_col
    if em not in df.columns:
        return None
    checked = F.col(em).isNotNull() & (F.col(em) != "")
    return checked, checked & F.coalesce(email_well_formed(em), F.lit(False))


def _dates_in_order(df: DataFrame, rules: RuleSet) -> tuple[Column, Column] | None:
    sourced, reviewed = rules.date_sourced_col, rules.date_reviewed_col
    if not {sourced, reviewed} <= set(df.columns):
        return None
    return F.lit(True), ~F.coalesce(iso_date(reviewed) < iso_date(sourced), F.lit(False))


def _no_future_dates(df: DataFrame, rules: RuleSet) -> tuple[Column, Column] | None:
    dates = [iso_date(c) for c in rules.date_cols if c in df.columns]
    if not dates:
        return None
    latest = F.greatest(*dates) if len(dates) > 1 else dates[0]
    return F.lit(True), ~F.coalesce(after(latest, rules.as_of), F.lit(False))


def _ebitda_within_revenue(df: DataFrame, rules: RuleSet) -> tuple[Column, Column] | None:
    if not {rules.revenue_col, rules.ebitda_col} <= set(df.columns):
        return None
    fails = F.abs(nan_to_null(F.col(rules.ebitda_col))) > nan_to_null(F.col(rules.revenue_col))
    return F.lit(True), ~F.coalesce(fails, F.lit(False))


def _revenue_in_range(df: DataFrame, rules: RuleSet) -> tuple[Column, Column] | None:
    if rules.revenue_col not in df.columns:
        return None
    r = nan_to_null(F.col(rules.revenue_col))
    fails = (r < F.lit(rules.revenue_min)) | (r > F.lit(rules.revenue_max))
    return F.lit(True), ~F.coalesce(fails, F.lit(False))


#: The rules of deal tables, in report order.
DEAL_RULES = (
    AccuracyRule("email_format", _email, guarded=True),
    AccuracyRule("date_sequence_sourced_reviewed", _dates_in_order),
    AccuracyRule("no_future_dates", _no_future_dates),
    AccuracyRule("ebitda_vs_revenue", _ebitda_within_revenue),
    AccuracyRule("revenue_range", _revenue_in_range),
)


def rule_columns(columns: list[str], rules: RuleSet) -> list[str]:
    """The columns that the rules read; all of them if there are rules of the caller's own."""
    if not set(rules.accuracy_rules) <= set(DEAL_RULES):
        return columns
    wanted = {f.name for f in rules.fields} | set(rules.domains) | set(rules.record_consistency_fields) | {
        rules.email_col,
        rules.company_col,
        rules.date_sourced_col,
        rules.date_reviewed_col,
        rules.revenue_col,
        rules.ebitda_col,
        *rules.date_cols,
        *rules.unique_by,
    }
    return [c for c in columns if c in wanted]
