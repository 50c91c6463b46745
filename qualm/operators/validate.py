"""Violation filters: the rows that break one rule, for review.

Each is a filter plus projection, so Catalyst pushes column pruning into the
scan and the work is a single map-only stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import after, email_loose_shape, exists, iso_date, nan_to_null, round_half_up1
from ..ruleset import RuleSet
from .joins import HOT_KEY_ROWS, hot_key_join


def future_date_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows where a sourcing, review or stage date (exact ISO) lies after the audit date."""
    latest = F.greatest(*[iso_date(c) for c in rules.date_cols])
    return df.where(F.coalesce(after(latest, rules.as_of), F.lit(False))).select(
        rules.order_by, rules.id_col, rules.company_col, *rules.date_cols
    )


def date_sequence_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows reviewed before they were sourced (both exact ISO dates)."""
    ds, dr = rules.date_sourced_col, rules.date_reviewed_col
    return df.where(F.coalesce(iso_date(dr) < iso_date(ds), F.lit(False))).select(
        rules.order_by, rules.id_col, rules.company_col, ds, dr
    )


def revenue_outlier_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows whose revenue exists and lies outside [revenue_min, revenue_max]."""
    r = nan_to_null(rules.revenue_col)
    out = df.where(F.coalesce((r < rules.revenue_min) | (r > rules.revenue_max), F.lit(False)))
    return out.select(
        rules.order_by,
        rules.id_col,
        rules.company_col,
        r.alias(rules.revenue_col),
        nan_to_null(rules.ebitda_col).alias(rules.ebitda_col),
    )


def negative_ebitda_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows with negative EBITDA and the margin (half-up, null without revenue)."""
    r = nan_to_null(rules.revenue_col)
    e = F.col(rules.ebitda_col)
    margin = round_half_up1(e / F.nullif(r, F.lit(0.0)) * 100.0)
    return df.where(exists(e) & (e < 0)).select(
        rules.order_by,
        rules.id_col,
        rules.company_col,
        r.alias(rules.revenue_col),
        e.alias(rules.ebitda_col),
        margin.alias("ebitda_margin_pct"),
    )


def loose_email_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Non-empty e-mails failing the loose something@something.xx shape."""
    em = F.col(rules.email_col)
    return df.where(em.isNotNull() & (em != "") & ~email_loose_shape(em)).select(
        rules.order_by, rules.id_col, rules.company_col, rules.email_col
    )


def ship_before_order_rows(lineitem: DataFrame, orders: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Order lines shipped before their order date.

    An equi-join on the order key (orders hold one row per key); both sides
    are pruned to the needed columns before the exchange, and an order with
    a very large number of lines is served from a broadcast
    (:func:`joins.hot_key_join`). Lines are not de-duplicated.
    """
    li = lineitem.select("l_orderkey", "l_linenumber", "l_shipdate").where(F.col("l_shipdate").isNotNull())
    od = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate").where(
        F.col("o_orderdate").isNotNull()
    )
    joined = hot_key_join(li, od, ["l_orderkey"], hot_rows=hot_rows)
    return joined.where(F.col("l_shipdate") < F.col("o_orderdate")).select(
        "l_orderkey", "l_linenumber", "l_shipdate", "o_orderdate"
    )


def negative_value_rows(df: DataFrame, col: str, output: Sequence[str]) -> DataFrame:
    """Rows whose numeric value is below zero (null and NaN skipped)."""
    c = F.col(col)
    return df.where(exists(c) & (c < 0)).select(*output)
