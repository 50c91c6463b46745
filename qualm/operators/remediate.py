"""Cleaning: trim, standardise categories, flag e-mails, drop repeated records,
coerce dates, flag dates and financials, and log what changed.

Everything but de-duplication is a per-row projection. De-duplication keeps
the lowest ``row_id`` per key with ``min_by``: map-side partial aggregation
keeps one candidate per key and task, so even a key that holds a third of all
rows ships only one row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import (
    blank_to_null,
    email_well_formed,
    iso_date,
    iso_date_text,
    nan_to_null,
    norm_key,
    strip,
    title_case,
)
from ..ruleset import RuleSet
from .joins import HOT_KEY_ROWS, hot_key_join

DATE_FLAG_SEQUENCE = "INVALID_SEQUENCE"
DATE_FLAG_FUTURE = "FUTURE_DATE"
FIN_FLAG_REVENUE = "REVENUE_OUTLIER"
FIN_FLAG_EBITDA = "NEGATIVE_EBITDA"


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def money_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip edge Unicode white space from every text column; empty text becomes null."""
    return df.withColumns({c: blank_to_null(c) for c in text_columns(df)})


def with_canonical(df: DataFrame, rules: RuleSet, names: Sequence[str], key: Callable[[str], Column] = norm_key) -> DataFrame:
    """Add ``_canonical_<name>``: what the synonyms make of each field's spelling, null where they don't know it.

    ``key`` gives the normalised spelling of a field.

    A hash join for each field, so the time doesn't grow with the number of
    synonyms. All joins read the same lookup, which Spark builds once and
    broadcasts if it is small.
    """
    if not names or isinstance(rules.synonyms, Mapping) and not rules.synonyms:
        return df.withColumns({f"_canonical_{n}": F.lit(None).cast("string") for n in names})
    lookup = rules.synonym_table(df.sparkSession).groupBy("alias").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "canonical"))).alias("_of_field")  # an entry for each field at most
    )
    for n in names:
        found = df.join(lookup, key(n) == F.col("alias"), "left")
        df = found.withColumn(f"_canonical_{n}", F.try_element_at("_of_field", F.lit(n))).drop("alias", "_of_field")
    return df


def standardized(name: str, c: Column | None = None) -> Column:
    """Canonical spelling of a categorical value, after :func:`with_canonical`.

    k = value stripped and lower-cased (null as ''). The synonym for k if
    there is one, else k title-cased, else (k empty) null.
    """
    key = norm_key(name if c is None else c)
    fallback = F.when(key != "", title_case(key))
    return F.coalesce(F.col(f"_canonical_{name}"), fallback)


def standardize_categories(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Map the standardised fields to canonical values through the synonyms."""
    names = [n for n in rules.standardized_fields if n in df.columns]
    return with_canonical(df, rules, names).withColumns({n: standardized(n) for n in names}).select(*df.columns)


def email_valid(rules: RuleSet) -> Column:
    """True only for a whole-value well-formed address; null and '' are false."""
    return F.coalesce(email_well_formed(rules.email_col), F.lit(False))


def flag_emails(df: DataFrame, rules: RuleSet) -> DataFrame:
    return df.select(rules.order_by, rules.email_col, email_valid(rules).alias("email_valid"))


def duplicate_key(rules: RuleSet) -> tuple[Column, Column]:
    """(normalised company, stripped date_sourced): the identity of a deal."""
    return norm_key(rules.company_col), strip(rules.date_sourced_col)


def flag_duplicates(df: DataFrame, rules: RuleSet) -> DataFrame:
    """is_duplicate for every row but the lowest row_id of its key.

    The first row per key is found with a partial-aggregated ``min`` and
    joined back on the unique row id, so no task receives a whole hot key.
    """
    order = rules.order_by
    company, date = duplicate_key(rules)
    keyed = df.select(order, company.alias("company_norm"), date.alias("date_key"))
    firsts = keyed.groupBy("company_norm", "date_key").agg(F.min(order).alias("_first"))
    marked = keyed.join(firsts.select(F.col("_first").alias(order), F.lit(True).alias("_is_first")), order, "left")
    return marked.select(
        order, "company_norm", "date_key", F.col("_is_first").isNull().alias("is_duplicate")
    )


def deduplicate(df: DataFrame, rules: RuleSet, per_key: Sequence[Column] = ()) -> DataFrame:
    """Keep the whole first row (lowest row_id) of each key; nothing is merged.

    ``per_key`` are aggregates over all rows of a key, added to the kept row.
    """
    order = rules.order_by
    company, date = duplicate_key(rules)
    cols = df.columns
    kept = (
        df.select(company.alias("_k1"), date.alias("_k2"), F.struct(*cols).alias("_row"), F.col(order).alias("_o"))
        .groupBy("_k1", "_k2")
        .agg(F.min_by("_row", "_o").alias("_row"), *per_key)
    )
    return kept.drop("_k1", "_k2").select("_row.*", *kept.columns[3:])


def coerce_dates(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Keep date text that is exactly YYYY-MM-DD of a real day (after stripping); null the rest."""
    names = [c for c in rules.date_cols if c in df.columns]
    return df.withColumns({c: iso_date_text(c) for c in names})


def _real_date(stripped: Column) -> Column:
    """Stripped date text, null unless it is exactly YYYY-MM-DD of a real day."""
    return F.when(iso_date(stripped).isNotNull(), stripped)


def date_flag(rules: RuleSet, future_first: bool = False) -> Column:
    """INVALID_SEQUENCE, FUTURE_DATE or '' over already coerced ISO date columns, whose text sorts as their dates do."""
    seq = F.coalesce(F.col(rules.date_reviewed_col) < F.col(rules.date_sourced_col), F.lit(False))
    latest = F.greatest(*rules.date_cols)
    fut = F.coalesce(latest > F.lit(rules.as_of).cast("date").cast("string"), F.lit(False))
    if future_first:
        return F.when(fut, DATE_FLAG_FUTURE).when(seq, DATE_FLAG_SEQUENCE).otherwise("")
    return F.when(seq, DATE_FLAG_SEQUENCE).when(fut, DATE_FLAG_FUTURE).otherwise("")


def flag_dates(df: DataFrame, rules: RuleSet, future_first: bool = False) -> DataFrame:
    """Per row: date_flag over the coerced dates."""
    return coerce_dates(df, rules).select(rules.order_by, date_flag(rules, future_first).alias("date_flag"))


def financial_flag(rules: RuleSet) -> Column:
    """'|'-joined REVENUE_OUTLIER and NEGATIVE_EBITDA codes, '' when neither applies."""
    r = nan_to_null(rules.revenue_col)
    e = nan_to_null(rules.ebitda_col)
    return F.concat_ws(
        "|",
        F.when((r > rules.revenue_max) | (r < rules.revenue_min), F.lit(FIN_FLAG_REVENUE)),
        F.when(e < 0, F.lit(FIN_FLAG_EBITDA)),
    )


def flag_financials(df: DataFrame, rules: RuleSet) -> DataFrame:
    return df.select(rules.order_by, financial_flag(rules).alias("financial_flag"))


def _changed(before: Column, after_: Column) -> Column:
    """A change, with null read as ''."""
    return F.coalesce(before.cast("string"), F.lit("")) != F.coalesce(after_.cast("string"), F.lit(""))


@dataclass(frozen=True)
class Remediation:
    """Result of a cleaning run: cleaned rows and the change log."""

    cleaned: DataFrame
    log: DataFrame


def _prepared(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``_stripped_<name>`` for text columns and ``_canonical_<name>`` for standardised ones.

    Cleaned values and change indicators use a stripped text several times; as a column it is computed once.
    """
    stripped = df.withColumns({f"_stripped_{c}": strip(c) for c in text_columns(df)})
    std_fields = [n for n in rules.standardized_fields if n in df.columns]
    return with_canonical(stripped, rules, std_fields, lambda n: F.lower(F.coalesce(f"_stripped_{n}", F.lit(""))))


def _shortened(c: str) -> Column:
    """Whether stripping changed a text, after :func:`_prepared`. It only removes characters, so the length tells."""
    return F.coalesce(F.octet_length(c) != F.octet_length(f"_stripped_{c}"), F.lit(False))


def _staged(df: DataFrame, rules: RuleSet) -> tuple[DataFrame, list[str], list[str]]:
    """Trim, standardise and flag e-mails, keeping the change indicators as columns."""
    texts = text_columns(df)
    std_fields = [n for n in rules.standardized_fields if n in df.columns]
    values, _ = _cleaned_values(df, rules)
    em = F.col(f"_stripped_{rules.email_col}")
    staged = _prepared(df, rules).select(
        *[values[c].alias(c) for c in df.columns],
        *[_shortened(c).alias(f"_trim_{c}") for c in texts],
        *[_changed(F.col(f"_stripped_{n}"), values[n]).alias(f"_std_{n}") for n in std_fields],
        F.coalesce((em != "") & ~email_well_formed(em), F.lit(False)).alias("_email_flag"),
    )
    return staged, texts, std_fields


def _finish(deduped: DataFrame, rules: RuleSet) -> DataFrame:
    """Steps after de-duplication, on stripped text: coerce dates, null NaN money, add the two flags."""
    out = deduped.withColumns({c: _real_date(F.col(c)) for c in rules.date_cols if c in deduped.columns})
    out = out.withColumns({c: nan_to_null(c) for c in money_columns(out)})
    return out.withColumns({"date_flag": date_flag(rules, rules.future_dates_first), "financial_flag": financial_flag(rules)})


def remediate(df: DataFrame, rules: RuleSet) -> Remediation:
    """Clean a table and describe the run.

    Order: trim text; standardise categories; flag e-mails; keep the first row
    per (company, date_sourced); coerce dates; flag dates and financials.
    Cleaned rows carry the input columns plus ``date_flag`` and
    ``financial_flag``. The log is lazy; build it with :func:`change_log`
    over materialised cleaned rows to avoid recomputing them.
    """
    cols = df.columns
    staged, _, _ = _staged(df, rules)
    cleaned = _finish(deduplicate(staged.select(*cols), rules), rules)
    return Remediation(cleaned=cleaned, log=change_log(df, rules, cleaned))


def change_log(df: DataFrame, rules: RuleSet, cleaned: DataFrame) -> DataFrame:
    """The change log of cleaning ``df`` into ``cleaned``.

    Trim, standardisation and e-mail counts come from one aggregate over the
    input rows (before de-duplication); dropped rows and the two flags from
    one aggregate over the cleaned rows.
    """
    staged, texts, std_fields = _staged(df, rules)
    pre = staged.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(f"_trim_{c}").alias(f"_trim_{c}") for c in texts],
        *[F.count_if(f"_std_{n}").alias(f"_std_{n}") for n in std_fields],
        F.count_if("_email_flag").alias("_email"),
    )
    post = cleaned.agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(F.col("date_flag") != "").alias("_dates"),
        F.count_if(F.col("financial_flag") != "").alias("_fin"),
    )
    return _log_rows(pre.crossJoin(post), rules, texts, std_fields)  # two single-row global aggregates


def _log_rows(totals: DataFrame, rules: RuleSet, texts: list[str], std_fields: list[str]) -> DataFrame:
    """Log rows from one row of totals (_rows, _kept, _trim_*, _std_*, _email, _dates, _fin)."""
    after = len(texts) + len(std_fields)
    entries = (
        [F.struct(F.lit(i).alias("_i"), F.lit("whitespace_trim").alias("step"), F.lit(c).alias("field"),
                  F.lit("changed").alias("action"), F.col(f"_trim_{c}").alias("records"))
         for i, c in enumerate(texts)]
        + [F.struct(F.lit(len(texts) + i).alias("_i"), F.lit(f"{n}_standardization").alias("step"), F.lit(n).alias("field"),
                    F.lit("changed").alias("action"), F.col(f"_std_{n}").alias("records"))
           for i, n in enumerate(std_fields)]
        + [
            F.struct(F.lit(after).alias("_i"), F.lit("email_validation_flag").alias("step"),
                     F.lit(rules.email_col).alias("field"), F.lit("flagged").alias("action"),
                     F.col("_email").alias("records")),
            F.struct(F.lit(after + 1).alias("_i"), F.lit("duplicate_flagging").alias("step"),
                     F.lit(f"{rules.company_col}+{rules.date_sourced_col}").alias("field"),
                     F.lit("flagged").alias("action"), (F.col("_rows") - F.col("_kept")).alias("records")),
            F.struct(F.lit(after + 2).alias("_i"), F.lit("date_validation_flag").alias("step"), F.lit("dates").alias("field"),
                     F.lit("flagged").alias("action"), F.col("_dates").alias("records")),
            F.struct(F.lit(after + 3).alias("_i"), F.lit("financial_outlier_flag").alias("step"),
                     F.lit("financials").alias("field"), F.lit("flagged").alias("action"),
                     F.col("_fin").alias("records")),
        ]
    )
    rows = totals.select(F.inline(F.array(*entries)))
    rows = rows.where((F.col("step") != "whitespace_trim") | (F.col("records") > 0))
    # At most one row per text column plus nine: a tiny single-partition numbering.
    seq = F.row_number().over(Window.orderBy("_i")).cast("int")
    return rows.select(seq.alias("seq"), "step", "field", "action", F.col("records").cast("long"))


def counted_columns(df: DataFrame, rules: RuleSet) -> list[str]:
    """Names of the per-survivor change counts added by :func:`remediate_with_counts`."""
    texts = text_columns(df)
    std_fields = [n for n in rules.standardized_fields if n in df.columns]
    return ["_rows", *[f"_trim_{c}" for c in texts], *[f"_std_{n}" for n in std_fields], "_email_flag"]


def remediate_with_counts(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Cleaned rows plus, per survivor, the change counts of all input rows of its key.

    The counts ride along in the de-duplication aggregate as sums (combined
    map-side like the kept row), so a cleaning job can write its rows and
    derive the change log from them without reading the input a second time.
    """
    cols = df.columns
    staged, _, _ = _staged(df, rules)
    company, date = duplicate_key(rules)
    counters = counted_columns(df, rules)[1:]
    kept = (
        staged.select(
            company.alias("_k1"), date.alias("_k2"), F.struct(*cols).alias("_row"), F.col(rules.order_by).alias("_o"),
            *[F.col(c).cast("long").alias(c) for c in counters],
        )
        .groupBy("_k1", "_k2")
        .agg(F.min_by("_row", "_o").alias("_row"), F.count(F.lit(1)).alias("_rows"),
             *[F.sum(c).alias(c) for c in counters])
    )
    return _finish(kept.select("_row.*", "_rows", *counters), rules)


def change_log_from_counts(with_counts: DataFrame, rules: RuleSet, input_columns: list[str],
                           input_text: list[str]) -> DataFrame:
    """The change log from the output of :func:`remediate_with_counts` (one aggregate)."""
    std_fields = [n for n in rules.standardized_fields if n in input_columns]
    totals = with_counts.agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_kept"),
        *[F.sum(f"_trim_{c}").alias(f"_trim_{c}") for c in input_text],
        *[F.sum(f"_std_{n}").alias(f"_std_{n}") for n in std_fields],
        F.sum("_email_flag").alias("_email"),
        F.count_if(F.col("date_flag") != "").alias("_dates"),
        F.count_if(F.col("financial_flag") != "").alias("_fin"),
    )
    filled = totals.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in totals.columns])
    return _log_rows(filled, rules, input_text, std_fields)


def remediation_log(df: DataFrame, rules: RuleSet) -> DataFrame:
    """The change log of cleaning ``df``, from one pass that carries counts through de-duplication."""
    return change_log_from_counts(remediate_with_counts(df, rules), rules, df.columns, text_columns(df))


def remediate_counting_changes(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Cleaned rows plus ``_changed_cells``: cells differing from the row's input.

    Changes are counted per row before de-duplication (against the final
    cleaned values) and carried through it, so counting needs no join of the
    output back to the input. De-duplication still keys on the trimmed, not
    yet coerced, date text, as in :func:`remediate`.
    """
    cols, texts, money = df.columns, text_columns(df), money_columns(df)
    pre_dedup, final = _cleaned_values(df, rules)

    def changed(c: str) -> Column:
        if c in money:
            return F.isnan(c)  # the only number that cleaning changes
        rewritten = c in rules.standardized_fields or c in rules.date_cols
        return _changed(F.col(c), final[c]) if rewritten else _shortened(c)

    diff = reduce(lambda a, b: a + b, [changed(c).cast("long") for c in [*texts, *money]], F.lit(0).cast("long"))
    staged = _prepared(df, rules).select(*[pre_dedup[c].alias(c) for c in cols], diff.alias("_changed_cells"))
    return _finish(deduplicate(staged, rules), rules)


def _cleaned_values(df: DataFrame, rules: RuleSet) -> tuple[dict[str, Column], dict[str, Column]]:
    """Each column as de-duplication sees it, and as cleaning leaves it, after :func:`_prepared`."""
    texts = set(text_columns(df))
    money = set(money_columns(df))
    pre_dedup = {}
    final = {}
    for c in df.columns:
        e = F.col(c)
        if c in texts:
            e = F.nullif(F.col(f"_stripped_{c}"), F.lit(""))
        if c in rules.standardized_fields:
            e = standardized(c, e)
        pre_dedup[c] = e
        f = e
        if c in rules.date_cols:
            f = _real_date(f)
        if c in money:
            f = nan_to_null(f)
        final[c] = f
    return pre_dedup, final


def cleaned_columns(df: DataFrame, rules: RuleSet, names: Sequence[str]) -> DataFrame:
    """The ``names`` columns of the cleaned rows, for reports that need few of them: only these pass de-duplication."""
    keys = [rules.order_by, rules.company_col, rules.date_sourced_col]
    needed = df.select(*dict.fromkeys([*keys, *names]))
    pre_dedup, final = _cleaned_values(needed, rules)
    kept = (
        _prepared(needed, rules)
        .select(norm_key(pre_dedup[keys[1]]).alias("_company"), pre_dedup[keys[2]].alias("_date"),
                F.col(keys[0]).alias("_order"), F.struct(*[final[n].alias(n) for n in names]).alias("_row"))
        .groupBy("_company", "_date")
        .agg(F.min_by("_row", "_order").alias("_row"))
    )
    return kept.select("_row.*")


def merge_records(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Clean a table and merge the records of each key into one, so that none of their values is lost.

    A column takes its value from the first record (by row_id) that has one;
    only row_id and loaded_at always come from the first record. Adds the two
    flags over the merged values, ``records`` (how many were merged) and
    ``filled`` (columns whose value comes from a later record). Each column is
    a partial aggregate, so a frequent key ships one row per task.
    """
    order, cols = rules.order_by, df.columns
    pre_dedup, final = _cleaned_values(df, rules)
    own = [c for c in (order, "loaded_at") if c in cols]
    merged = [c for c in cols if c not in own]
    cleaned = _prepared(df, rules).select(
        norm_key(pre_dedup[rules.company_col]).alias("_company"), pre_dedup[rules.date_sourced_col].alias("_date"),
        F.struct(*[F.col(c) for c in own]).alias("_first"),
        F.col(order).alias("_at"), *[final[c].alias(c) for c in merged],
    )

    def first_value(c: str) -> Column:
        # Built inside the aggregate: the rows that it sorts hold their place once, not once for each column.
        return F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("_at").alias("at"), F.col(c).alias("value")))).alias(c)

    groups = cleaned.groupBy("_company", "_date").agg(
        F.min("_first").alias("_first"), F.count(F.lit(1)).alias("records"), *[first_value(c) for c in merged]
    )
    later = F.array(*[F.when(F.col(f"{c}.at") > F.col(f"_first.{order}"), F.lit(c)) for c in merged])
    rows = groups.select(
        *[F.col(f"_first.{c}" if c in own else f"{c}.value").alias(c) for c in cols], "records", F.array_compact(later).alias("filled")
    )
    flags = {"date_flag": date_flag(rules, rules.future_dates_first), "financial_flag": financial_flag(rules)}
    return rows.withColumns(flags).select(*cols, *flags, "records", "filled")


def change_history(df: DataFrame, rules: RuleSet, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """What cleaning does to a table, cell by cell: row_id, action, field, old_value, new_value, kept_row_id.

    A ``changed`` row for each text cell of a kept record whose value differs
    in any character, null and '' included; a ``dropped`` row for each removed
    record, with the one kept in its place. Applied to the table, the history
    gives the cleaned rows.
    """
    order, texts = rules.order_by, text_columns(df)
    pre_dedup, final = _cleaned_values(df, rules)

    def cell(c: str) -> Column:
        old, new = F.col(f"_old_{c}"), F.col(f"_new_{c}")
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(c).alias("field"), old.alias("old_value"), new.alias("new_value")))

    company, date = (pre_dedup[c] for c in (rules.company_col, rules.date_sourced_col))
    keys = _prepared(df.select(order, rules.company_col, rules.date_sourced_col), rules)
    keyed = keys.select(F.col(order).alias("row_id"), norm_key(company).alias("_company"), date.alias("_date"))
    per_key = keyed.groupBy("_company", "_date").agg(F.min("row_id").alias("kept_row_id"), F.count(F.lit(1)).alias("n"))
    repeated = per_key.where("n > 1").select("_company", "_date", "kept_row_id")
    dropped = hot_key_join(keyed, repeated, ["_company", "_date"], null_safe=["_date"], hot_rows=hot_rows, big_key_counts=per_key.drop("kept_row_id"))
    dropped = dropped.where("row_id <> kept_row_id").select("row_id", "kept_row_id")

    # Cleaned values are columns before they are cells: inside a lambda's array they would be computed again at each use.
    both = _prepared(df, rules).select(F.col(order).alias("row_id"), *[F.col(c).alias(f"_old_{c}") for c in texts], *[final[c].alias(f"_new_{c}") for c in texts])
    cells = both.select("row_id", F.lit("changed").alias("action"), F.inline(F.array(*[cell(c) for c in texts]))).where("field IS NOT NULL")
    changed = cells.join(dropped, "row_id", "left_anti")
    none = F.lit(None).cast("string")
    return changed.withColumn("kept_row_id", F.lit(None).cast("long")).unionByName(dropped.select(
        "row_id", F.lit("dropped").alias("action"), none.alias("field"), none.alias("old_value"), none.alias("new_value"), "kept_row_id"))


def consolidate(tables: Sequence[DataFrame], rules: RuleSet, order: Sequence[str]) -> DataFrame:
    """Clean records of several systems as one table, one survivor for each key.

    Every table holds ``source_system`` and the columns in ``order``. Of the
    records with one key the survivor comes from the earliest table, then is
    the first by ``order``. ``records`` counts those with its key, itself
    included, and ``in_both`` tells whether more than one table holds it.
    """
    ranked = [t.withColumn("_order", F.struct(F.lit(i).alias("table"), *order)) for i, t in enumerate(tables)]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ranked)
    rules = replace(rules, order_by="_order")
    staged, _, _ = _staged(together, rules)
    per_key = [F.count(F.lit(1)).alias("records"), (F.min("_o.table") < F.max("_o.table")).alias("in_both")]
    return _finish(deduplicate(staged.select(*together.columns), rules, per_key), rules).drop("_order")


def _spellings(df: DataFrame, names: Sequence[str], value: Callable[[str], Column], label: str) -> DataFrame:
    """How often each field holds each spelling: field, ``label``, records. Nulls are left out."""
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("field"), value(n).alias(label)) for n in names])))
    return cells.where(F.col(label).isNotNull()).groupBy("field", label).agg(F.count(F.lit(1)).alias("records"))


def standardization_changes(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Stored spellings that standardisation rewrites, into what, and how often. Each distinct spelling is looked up once."""
    names = [n for n in rules.standardized_fields if n in df.columns]
    stored = _spellings(df, names, F.col, "value_before").withColumn("alias", norm_key("value_before"))
    known = stored.join(rules.synonym_table(df.sparkSession), ["field", "alias"], "left")
    after_ = F.coalesce("canonical", F.nullif(title_case("alias"), F.lit("")))
    changed = known.withColumn("value_after", after_).where(_changed(F.col("value_before"), F.col("value_after")))
    return changed.select("field", "value_before", "value_after", "records")


def unmapped_category_values(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Spellings no synonym covers, with their frequency and title-cased form."""
    names = [n for n in rules.standardized_fields if n in df.columns]
    held = _spellings(df, names, lambda n: F.nullif(norm_key(n), F.lit("")), "value_key")
    known = rules.synonym_table(df.sparkSession).select("field", F.col("alias").alias("value_key"))
    counted = held.join(known, ["field", "value_key"], "left_anti")
    std = title_case(F.col("value_key"))
    membership = F.lit(False)
    for n in names:
        membership = F.when(F.col("field") == n, std.isin(list(rules.domains.get(n, ())))).otherwise(membership)
    return counted.select("field", "value_key", "records", std.alias("standardized"),
                          F.coalesce(membership, F.lit(False)).alias("in_domain"))
