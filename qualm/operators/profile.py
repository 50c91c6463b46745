"""Profiling: per-field completeness, consistency and accuracy, uniqueness,
and the drill-down lists behind them.

Counts come from one wide aggregate (see :func:`checks.quality_counts`) and
are turned into one row per field with ``inline``. Drill-downs that rank
values use ``min(row_id)`` aggregates plus a per-field top-k, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle, so each task
sends at most k rows per field.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import nan_to_null, norm_key, pct, pct_guarded, round_half_up1, strip_spaces
from ..ruleset import RuleSet
from .joins import HOT_KEY_ROWS, hot_key_join
from .checks import (
    company_key,
    in_domain,
    prepared,
    quality_counts,
    rule_checks,
    uniqueness_counts,
    uniqueness_pct,
)


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def _inline(frame: DataFrame, structs: list[Column], keep: Sequence[str] = ()) -> DataFrame:
    return frame.select(*keep, F.inline(F.array(*structs)))


def completeness_by_field(df: DataFrame, rules: RuleSet, by: Sequence[str] = ()) -> DataFrame:
    """Per completeness field: total, populated, missing, completeness_pct.

    Populated means not null, not NaN and, for text, not blank after
    stripping edge white space. With ``by``, one row per group and field.
    """
    fields = rules.checked_fields(df.columns)
    if not fields:
        return _empty(df, "field string, tier string, position int, total bigint, populated bigint, "
                          "missing bigint, completeness_pct double")
    counts = quality_counts(df.select(*by, *[f.name for f in fields]), rules, by)
    rows = _inline(
        counts,
        [
            F.struct(
                F.lit(f.name).alias("field"),
                F.lit(f.tier).alias("tier"),
                F.lit(f.position).cast("int").alias("position"),
                F.col(f"pop_{f.name}").alias("populated"),
            )
            for f in fields
        ],
        keep=[*by, "total"],
    )
    return rows.select(
        *by,
        "field",
        "tier",
        "position",
        "total",
        "populated",
        (F.col("total") - F.col("populated")).alias("missing"),
        pct(F.col("populated"), F.col("total")).alias("completeness_pct"),
    )


def completeness_by_group(df: DataFrame, rules: RuleSet, group: str, group_expr: Column) -> DataFrame:
    """Completeness of every checked field for each value of a grouping expression."""
    keyed = df.withColumn(group, group_expr)
    out = completeness_by_field(keyed, rules, by=[group])
    return out.select(group, "field", "total", "populated", "completeness_pct")


def consistency_by_field(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Per categorical field: non-null values, valid (stripped, in the list), invalid, pct."""
    names = rules.domain_fields(df.columns)
    if not names:
        return _empty(df, "field string, non_null bigint, valid bigint, invalid bigint, consistency_pct double")
    counts = quality_counts(df.select(*names), rules)
    rows = _inline(
        counts,
        [
            F.struct(
                F.lit(n).alias("field"),
                F.col(f"nn_{n}").alias("non_null"),
                F.col(f"valid_{n}").alias("valid"),
            )
            for n in names
        ],
    )
    return rows.select(
        "field",
        "non_null",
        "valid",
        (F.col("non_null") - F.col("valid")).alias("invalid"),
        pct_guarded(F.col("valid"), F.col("non_null")).alias("consistency_pct"),
    )


def _long_values(df: DataFrame, names: list[str], with_order: str | None = None) -> DataFrame:
    """(field, value[, order]) for the given text fields, one row per cell."""
    keep = [with_order] if with_order else []
    return df.select(
        *keep,
        F.inline(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).cast("string").alias("value")) for n in names])),
    )


def domain_cardinality(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Distinct stored non-null values per categorical field against the allowed count.

    Distinct counting first reduces to (field, value) pairs with a partial
    aggregate, so it never holds a whole column in one task.
    """
    names = rules.domain_fields(df.columns)
    if not names:
        return _empty(df, "field string, unique_values bigint, expected_unique bigint")
    pairs = _long_values(df, names).where(F.col("value").isNotNull()).distinct()
    counted = pairs.groupBy("field").agg(F.count(F.lit(1)).alias("unique_values"))
    expected = df.sparkSession.createDataFrame(
        [(n, len(set(rules.domains.get(n, ())))) for n in names], "field string, expected_unique bigint"
    )
    return expected.join(counted, "field", "left").select(
        "field", F.coalesce(F.col("unique_values"), F.lit(0)).alias("unique_values"), "expected_unique"
    )


def invalid_examples(df: DataFrame, rules: RuleSet, k: int = 5) -> DataFrame:
    """First k distinct invalid values per field, by the lowest row at which each occurs."""
    names = rules.domain_fields(df.columns)
    order = rules.order_by
    if not names:
        return _empty(df, "field string, rank int, value string, first_row_id bigint")
    invalid = F.struct(
        *[
            F.when(F.col(n).isNotNull() & ~F.coalesce(in_domain(rules, n), F.lit(False)), F.col(n)).alias(n)
            for n in names
        ]
    )
    marked = df.select(order, invalid.alias("_bad")).select(order, "_bad.*")
    cells = _long_values(marked, names, with_order=order).where(F.col("value").isNotNull())
    firsts = cells.groupBy("field", "value").agg(F.min(order).alias("first_row_id"))
    w = Window.partitionBy("field").orderBy("first_row_id", "value")
    ranked = firsts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("field", F.col("rank").cast("int"), "value", F.col("first_row_id").cast("long"))


def nonstandard_values(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Every distinct stored value outside the allowed list (untrimmed), with its row count."""
    names = [n for n in rules.nonstandard_fields if n in df.columns]
    if not names:
        return _empty(df, "field string, value string, record_count bigint")
    marked = df.select(
        *[F.when(~F.coalesce(in_domain(rules, n, trim=False), F.lit(True)), F.col(n)).alias(n) for n in names]
    )
    cells = _long_values(marked, names).where(F.col("value").isNotNull())
    counted = cells.groupBy("field", "value").agg(F.count(F.lit(1)).alias("record_count"))
    return counted.orderBy("field", F.desc("record_count"), "value")


def accuracy_by_rule(df: DataFrame, rules: RuleSet, by: Sequence[str] = ()) -> DataFrame:
    """Per accuracy rule (and group): rows checked, valid, invalid and the accuracy percentage."""
    checks = rule_checks(df, rules)
    tested = [r for r in rules.accuracy_rules if r.name in checks]
    counts = quality_counts(df, replace(rules, fields=(), domains={}), by)
    rows = _inline(
        counts,
        [
            F.struct(
                F.lit(r.name).alias("rule"),
                F.col(f"chk_{r.name}").alias("checked"),
                F.col(f"ok_{r.name}").alias("valid"),
                F.lit(r.guarded).alias("_guarded"),
            )
            for r in tested
        ],
        keep=list(by),
    )
    return rows.select(
        *by,
        "rule",
        "checked",
        "valid",
        (F.col("checked") - F.col("valid")).alias("invalid"),
        F.when(F.col("_guarded"), pct_guarded(F.col("valid"), F.col("checked")))
        .otherwise(pct(F.col("valid"), F.col("checked")))
        .alias("accuracy_pct"),
    )


def rule_flags(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Per row: pass/fail of each accuracy rule (email null when there is nothing to check)."""
    checks = rule_checks(df, rules)
    cols = []
    for r in rules.accuracy_rules:
        if r.name not in checks:
            continue
        checked, valid = checks[r.name]
        cols.append((F.when(checked, valid) if r.guarded else valid).alias(r.name))
    return prepared(df, rules).select(rules.order_by, *cols)


def uniqueness_profile(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows, rows in repeated (company, date_sourced) keys, unique rows, uniqueness_pct."""
    u = uniqueness_counts(df, rules)
    return u.select(
        F.col("u_total").cast("long").alias("total_records"),
        F.col("u_dup").cast("long").alias("duplicate_records"),
        (F.col("u_total") - F.col("u_dup")).cast("long").alias("unique_records"),
        uniqueness_pct(F.col("u_total"), F.col("u_dup")).alias("uniqueness_pct"),
    )


def _key_stats(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Per (company, date_sourced) key: rows and lowest row id. Partial aggregation absorbs hot keys."""
    return (
        df.select(company_key(rules).alias("company_norm"), F.col(rules.date_sourced_col).alias("_date"), rules.order_by)
        .groupBy("company_norm", "_date")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(rules.order_by).alias("first_row_id"))
    )


def duplicate_examples(df: DataFrame, rules: RuleSet, k: int = 10) -> DataFrame:
    """First k distinct normalised names among duplicate rows, in table order."""
    repeated = _key_stats(df, rules).where(F.col("group_size") > 1)
    names = repeated.groupBy("company_norm").agg(F.min("first_row_id").alias("first_row_id"))
    top = names.orderBy("first_row_id", "company_norm").limit(k)
    w = Window.orderBy("first_row_id", "company_norm")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "company_norm", F.col("first_row_id").cast("long")
    )


def duplicate_rows(df: DataFrame, rules: RuleSet, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every row whose (company, date_sourced) key repeats, with company_norm and group_size.

    Key sizes come from a partial aggregate; rows are matched back to their
    key's size with :func:`joins.hot_key_join`, so a key holding a large
    share of the rows is served from a broadcast instead of one task.
    """
    keyed = df.select(*df.columns, company_key(rules).alias("company_norm"),
                      F.col(rules.date_sourced_col).alias("_date"))
    stats = keyed.groupBy("company_norm", "_date").agg(F.count(F.lit(1)).alias("n"))
    repeated = stats.where(F.col("n") > 1).select("company_norm", "_date", F.col("n").alias("group_size"))
    joined = hot_key_join(keyed, repeated, ["company_norm", "_date"], null_safe=["_date"], hot_rows=hot_rows,
                          big_key_counts=stats)
    return joined.select(*df.columns, "company_norm", F.col("group_size").cast("long"))


def duplicate_groups(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Repeated (lower(trim(company)), date_sourced) groups with their size and sorted ids.

    The SQL-style key trims spaces only and keeps null names null. Each group's
    ids are joined in code-point order, repeats kept.
    """
    key = F.lower(strip_spaces(rules.company_col))
    keyed = df.select(
        key.alias("normalized_company"), F.col(rules.date_sourced_col).alias("date_sourced"), F.col(rules.id_col)
    )
    groups = keyed.groupBy("normalized_company", "date_sourced").agg(
        F.count(F.lit(1)).alias("occurrence_count"),
        F.expr(f"listagg(`{rules.id_col}`, ',') WITHIN GROUP (ORDER BY `{rules.id_col}`)").alias("deal_ids"),
    )
    return groups.where(F.col("occurrence_count") > 1).orderBy(
        F.desc("occurrence_count"), F.asc_nulls_first("normalized_company"), F.asc_nulls_first("date_sourced")
    )


def duplicate_group_members(df: DataFrame, rules: RuleSet, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Members of repeated (lower(trim(company)), date_sourced) groups, one row each.

    The same groups as :func:`duplicate_groups`, but as (group, deal_id,
    row_id) rows, so a group of any size is spread over many tasks instead of
    being folded into one string.
    """
    keyed = df.select(
        F.lower(strip_spaces(rules.company_col)).alias("normalized_company"),
        F.col(rules.date_sourced_col).alias("date_sourced"),
        F.col(rules.id_col),
        F.col(rules.order_by),
    )
    stats = keyed.groupBy("normalized_company", "date_sourced").agg(F.count(F.lit(1)).alias("n"))
    repeated = stats.where(F.col("n") > 1).select(
        "normalized_company", "date_sourced", F.col("n").alias("occurrence_count")
    )
    return hot_key_join(keyed, repeated, ["normalized_company", "date_sourced"],
                        null_safe=["normalized_company", "date_sourced"], hot_rows=hot_rows, big_key_counts=stats)


def repeated_values(df: DataFrame, col: str, order_col: str, count_name: str = "occurrence_count",
                    list_name: str = "row_ids") -> DataFrame:
    """Values of ``col`` held by more than one row, with the sorted ``order_col`` values holding each."""
    counted = df.groupBy(col).agg(
        F.count(F.lit(1)).alias(count_name), F.sort_array(F.collect_list(order_col)).alias(list_name)
    )
    return counted.where(F.col(count_name) > 1)


def repeated_members(df: DataFrame, value: Column, member: str, name: str) -> DataFrame:
    """Members of each group of rows that share ``value``, one row each: first member, group size, member.

    A group of any size stays spread over tasks. Values are compared by their
    SHA-256 digest, so long texts don't travel.
    """
    keyed = df.select(F.sha2(value, 256).alias("_key"), F.col(member).alias(name)).where(F.col("_key").isNotNull())
    stats = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("n"), F.min(name).alias(f"first_{name}"))
    repeated = stats.where("n > 1").select("_key", f"first_{name}", F.col("n").alias("occurrence_count"))
    joined = hot_key_join(keyed, repeated, ["_key"], big_key_counts=stats)
    return joined.select(f"first_{name}", "occurrence_count", name)


def table_summary(df: DataFrame) -> DataFrame:
    """Rows, columns and the time the summary was computed."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.lit(len(df.columns)).cast("int").alias("total_columns"),
        F.current_timestamp().alias("profiled_at"),
    )


def null_profile(df: DataFrame, only_with_nulls: bool = True, column_label: str = "column_name") -> DataFrame:
    """Null count and percentage per column; NaN counts as null, blank text does not."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        exprs.append(F.count_if(is_missing).alias(f"n_{f.name}"))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *exprs)
    rows = _inline(
        counts,
        [F.struct(F.lit(f.name).alias(column_label), F.col(f"n_{f.name}").alias("null_count")) for f in df.schema.fields],
        keep=["_rows"],
    )
    out = rows.select(column_label, "null_count", pct(F.col("null_count"), F.col("_rows")).alias("null_pct"))
    return out.where(F.col("null_count") > 0) if only_with_nulls else out


# Fields of the SQL completeness check, in report order.
SQL_COMPLETENESS_FIELDS = (
    "deal_id",
    "company_name",
    "industry",
    "focus_area",
    "revenue_usd",
    "ebitda_usd",
    "contact_email",
)


def sql_completeness_check(df: DataFrame, fields: Sequence[str] = SQL_COMPLETENESS_FIELDS) -> DataFrame:
    """Missing counts with SQL conventions: blank means only U+0020 spaces; round half up."""
    names = [f for f in fields if f in df.columns]
    exprs = []
    for n in names:
        dt = df.schema[n].dataType
        c = F.col(n)
        if isinstance(dt, T.StringType):
            missing = c.isNull() | (strip_spaces(c) == "")
        elif isinstance(dt, (T.DoubleType, T.FloatType)):
            missing = c.isNull() | F.isnan(c)
        else:
            missing = c.isNull()
        exprs.append(F.count_if(missing).alias(f"m_{n}"))
    counts = df.agg(F.count(F.lit(1)).alias("total_records"), *exprs)
    rows = _inline(
        counts, [F.struct(F.lit(n).alias("field"), F.col(f"m_{n}").alias("missing")) for n in names],
        keep=["total_records"],
    )
    tot = F.col("total_records")
    return rows.select(
        "field",
        "total_records",
        "missing",
        round_half_up1((tot - F.col("missing")).cast("double") * 100.0 / F.nullif(tot, F.lit(0))).alias(
            "completeness_pct"
        ),
    )


# Fields pooled by the SQL critical-completeness check; date_sourced only needs to be non-null.
CRITICAL_TEXT_FIELDS = ("company_name", "industry", "deal_type", "deal_stage", "deal_owner")


def critical_scorecard(df: DataFrame, rules: RuleSet) -> DataFrame:
    """SQL-style one-row scorecard: pooled critical completeness, untrimmed
    industry consistency and uniqueness counting only surplus rows."""
    filled = [
        F.count_if(F.col(n).isNotNull() & (strip_spaces(n) != "")) for n in CRITICAL_TEXT_FIELDS if n in df.columns
    ]
    filled.append(F.count_if(F.col(rules.date_sourced_col).isNotNull()))
    pooled = filled[0]
    for x in filled[1:]:
        pooled = pooled + x
    ind = F.col("industry")
    main = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        pooled.alias("_filled"),
        F.count_if(in_domain(rules, "industry", trim=False)).alias("_ind_ok"),
        F.count(ind).alias("_ind_nn"),
    )
    key = df.select(
        F.lower(strip_spaces(rules.company_col)).alias("_c"), F.col(rules.date_sourced_col).alias("_d")
    ).groupBy("_c", "_d").agg(F.count(F.lit(1)).alias("_n"))
    surplus = key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).alias("_surplus"))
    tot = F.col("total_records")
    both = main.crossJoin(surplus)  # two single-row global aggregates
    return both.select(
        "total_records",
        round_half_up1(F.col("_filled").cast("double") * 100.0 / (F.nullif(tot, F.lit(0)) * 6)).alias(
            "critical_field_completeness_pct"
        ),
        round_half_up1(F.col("_ind_ok").cast("double") * 100.0 / F.nullif(F.col("_ind_nn"), F.lit(0))).alias(
            "industry_consistency_pct"
        ),
        round_half_up1((tot - F.col("_surplus")).cast("double") * 100.0 / F.nullif(tot, F.lit(0))).alias(
            "uniqueness_pct"
        ),
    )


def approx_distinct_values(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values of every column (NaN is null).

    Cells are unpivoted to (column, text value) and sketched per column, so
    the plan holds one sketch definition whatever the width of the table and
    each task ships one fixed-size sketch per column.
    """
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        cells.append(F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("value")))
    long = df.select(F.inline(F.array(*cells)))
    sketched = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("_n"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
    return names.join(sketched, "column_name", "left").select(
        "column_name", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("approx_distinct")
    )


def text_duplicate_groups(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Groups of rows whose text repeats after stripping and lower-casing.

    Texts are grouped by a SHA-256 digest of the normalised text plus its
    length, so the shuffle carries fixed-size keys instead of whole documents.
    """
    key = norm_key(text_col)
    keyed = df.select(F.sha2(key, 256).alias("_h"), F.length(key).alias("_len"), F.col(id_col))
    groups = keyed.groupBy("_h", "_len").agg(
        F.count(F.lit(1)).alias("occurrence_count"),
        F.min(id_col).alias("first_doc_id"),
        F.sort_array(F.collect_list(id_col)).alias("doc_ids"),
    )
    return groups.where(F.col("occurrence_count") > 1).select("first_doc_id", "occurrence_count", "doc_ids")


def key_uniqueness_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, rows in repeated keys, unique rows, surplus rows and uniqueness_pct for any key."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    u = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("t"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("d"),
        F.count_if(F.col("_n") > 1).alias("k"),
    )
    return u.select(
        F.col("t").cast("long").alias("total_records"),
        F.col("d").cast("long").alias("duplicate_records"),
        (F.col("t") - F.col("d")).cast("long").alias("unique_records"),
        (F.col("d") - F.col("k")).cast("long").alias("surplus_records"),
        uniqueness_pct(F.col("t"), F.col("d")).alias("uniqueness_pct"),
    )
