"""Row-level quality checks and the one-pass aggregate built from them.

Every check is a boolean ``Column``. The profile, the scorecard and the grouped
scorecards all come from :func:`quality_counts`: one scan, one hash aggregate
with map-side partial aggregation, so the shuffle carries one small row per
task and group no matter how large the table is. Uniqueness needs a key-level
count first (:func:`uniqueness_counts`); it reads two columns only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import exists, norm_key, pct, pct_guarded, r1, strip
from ..ruleset import RuleSet

def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, name: str) -> Column:
    """A real value: not null, not NaN and, for text, not blank after stripping."""
    c = F.col(name)
    if _is_text(df, name):
        return c.isNotNull() & (strip(c) != "")
    if _is_fractional(df, name):
        return exists(c)
    return c.isNotNull()


def not_missing(df: DataFrame, name: str) -> Column:
    """Not null and not NaN; blank text counts as present (record completeness)."""
    c = F.col(name)
    if _is_fractional(df, name):
        return exists(c)
    return c.isNotNull()


def in_domain(rules: RuleSet, name: str, trim: bool = True) -> Column:
    """Value (stripped unless ``trim`` is false) is one of the field's allowed values.

    Null for a null value, so callers choose how null counts.
    """
    c = strip(F.col(name)) if trim else F.col(name)
    return c.isin(list(rules.domains.get(name, ())))


def rule_checks(df: DataFrame, rules: RuleSet) -> dict[str, tuple[Column, Column]]:
    """The rule set's accuracy rules that fit the table, as (checked, valid) boolean pairs, never null."""
    found = {rule.name: rule.check(df, rules) for rule in rules.accuracy_rules}
    return {name: pair for name, pair in found.items() if pair is not None}


def prepared(df: DataFrame, rules: RuleSet) -> DataFrame:
    """``df`` with the columns that rules take from other tables."""
    for rule in rules.accuracy_rules:
        df = rule.prepare(df) if rule.prepare else df
    return df


def company_key(rules: RuleSet) -> Column:
    """Normalised company: stripped, lower-cased, null read as ''."""
    return norm_key(rules.company_col)


def quality_counts(df: DataFrame, rules: RuleSet, by: Sequence[Column | str] = ()) -> DataFrame:
    """One row per group (or one row overall) of every count the profile needs.

    Columns: ``total``; ``pop_<field>`` per completeness field;
    ``nn_<field>`` and ``valid_<field>`` per categorical field;
    ``chk_<rule>`` and ``ok_<rule>`` per accuracy rule.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for f in rules.checked_fields(df.columns):
        aggs.append(F.count_if(present(df, f.name)).alias(f"pop_{f.name}"))
    for name in rules.domain_fields(df.columns):
        aggs.append(F.count(F.col(name)).alias(f"nn_{name}"))
        aggs.append(F.count_if(in_domain(rules, name)).alias(f"valid_{name}"))
    for rule, (checked, valid) in rule_checks(df, rules).items():
        aggs.append(F.count_if(checked).alias(f"chk_{rule}"))
        aggs.append(F.count_if(valid).alias(f"ok_{rule}"))
    df = prepared(df, rules)
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*aggs)


def uniqueness_key(rules: RuleSet) -> Column:
    """What names a record: (company, date_sourced), or the rule set's ``unique_by``."""
    return F.struct(*([F.col(c) for c in rules.unique_by] or [company_key(rules), F.col(rules.date_sourced_col)]))


def uniqueness_counts(df: DataFrame, rules: RuleSet, by: Sequence[str] = ()) -> DataFrame:
    """Rows and rows in repeated keys (see :func:`uniqueness_key`), per group.

    The key-level count is a hash aggregate with map-side combining, so a key
    holding a large share of the rows is reduced before the shuffle.
    """
    keyed = df.select(*by, uniqueness_key(rules).alias("_key"))
    per_key = keyed.groupBy(*by, "_key").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_key.groupBy(*by) if by else per_key.groupBy()
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("u_total"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("u_dup"),
    )


def uniqueness_pct(total: Column, dup: Column) -> Column:
    return r1((1.0 - dup.cast("double") / F.greatest(total, F.lit(1)).cast("double")) * 100.0)


def _mean_in_order(cols: list[Column]) -> Column:
    """Sum left to right, then divide: a fixed order keeps rounding reproducible.

    Null when there are no terms or any term is null.
    """
    if not cols:
        return F.lit(None).cast("double")
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / float(len(cols))


def field_pcts(counts: DataFrame, rules: RuleSet, columns: list[str]) -> dict[str, list[tuple[str, Column]]]:
    """Per-field and per-rule percentage expressions over a quality_counts frame."""
    tested = [r for r in rules.accuracy_rules if f"chk_{r.name}" in counts.columns]
    return {
        "completeness": [
            (f.name, pct(F.col(f"pop_{f.name}"), F.col("total"))) for f in rules.checked_fields(columns)
        ],
        "consistency": [
            (n, pct_guarded(F.col(f"valid_{n}"), F.col(f"nn_{n}"))) for n in rules.domain_fields(columns)
        ],
        "accuracy": [
            (
                r.name,
                (pct_guarded if r.guarded else pct)(F.col(f"ok_{r.name}"), F.col(f"chk_{r.name}")),
            )
            for r in tested
        ],
    }


def dimension_columns(counts: DataFrame, rules: RuleSet, columns: list[str]) -> dict[str, Column]:
    """Table-level completeness, consistency and accuracy: r1 of the mean of rounded percentages."""
    pcts = field_pcts(counts, rules, columns)
    return {dim: r1(_mean_in_order([c for _, c in items])) for dim, items in pcts.items()}


def composite(completeness: Column, consistency: Column, accuracy: Column, uniqueness: Column) -> Column:
    """Weighted composite 30/30/25/15, summed in that order, rounded half-even."""
    return r1(completeness * 0.30 + consistency * 0.30 + accuracy * 0.25 + uniqueness * 0.15)
