"""Defect injection: plant known missing values and near-duplicate records
into a table, to measure how many of them the quality checks find.

Every random choice is a hash of (seed, row key, purpose), so results do
not depend on partitioning, row order or the number of executors, and the
same seed always gives the same table. Nothing is sampled on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import strip
from ..ruleset import RuleSet
from .profile import null_profile
from .remediate import flag_duplicates

# Per-column null rates used by default (CRM export defect profile).
DEFAULT_NULL_RATES = {
    "focus_area": 0.12,
    "intermediary": 0.15,
    "deal_size_usd": 0.18,
    "revenue_usd": 0.10,
    "ebitda_usd": 0.15,
    "date_reviewed": 0.08,
    "stage_date": 0.10,
    "city": 0.05,
    "state": 0.05,
    "contact_email": 0.12,
    "contact_phone": 0.15,
}
DEFAULT_DUPLICATE_RATE = 0.05
DEFAULT_SEED = 42

_TWO_POW_53 = float(1 << 53)


def uniform(seed: int, key: Column, purpose: str) -> Column:
    """A reproducible draw in [0, 1) from (seed, key, purpose)."""
    h = F.xxhash64(F.lit(seed), key, F.lit(purpose))
    return F.shiftrightunsigned(h, 11).cast("double") / _TWO_POW_53


def inject_nulls(
    df: DataFrame, rates: Mapping[str, float] = DEFAULT_NULL_RATES, seed: int = DEFAULT_SEED, key: str = "row_id"
) -> DataFrame:
    """Null each listed column independently at its rate; other cells are unchanged."""
    k = F.col(key)
    return df.withColumns(
        {c: F.when(uniform(seed, k, f"null:{c}") >= rate, F.col(c)) for c, rate in rates.items() if c in df.columns}
    )


def inject_duplicates(
    df: DataFrame,
    rules: RuleSet,
    rate: float = DEFAULT_DUPLICATE_RATE,
    seed: int = DEFAULT_SEED,
    key: str = "row_id",
) -> DataFrame:
    """Append near-copies of randomly chosen rows, with ``copy_of`` naming the source.

    A copy gets a new row id above every input id (max id + offset of the
    source id), a deal id numbered above all of the input's, and one variant with equal chances: identical,
    upper-cased company, company re-padded with two spaces, or another deal
    stage spelling from the synonyms.
    """
    k = F.col(key)
    number = F.regexp_extract(F.col(rules.id_col), r"^D-0*(\d{1,18})$", 1).try_cast("long")
    bounds = df.agg(F.min(key).alias("_min"), F.max(key).alias("_max"), F.coalesce(F.max(number), F.lit(0)).alias("_top"))
    known = rules.synonym_table(df.sparkSession).where("field = 'deal_stage'")
    stages = known.agg(F.array_sort(F.collect_list("alias")).alias("_stages"))  # a single row
    variant = F.floor(uniform(seed, k, "variant") * 4).cast("int")
    sources = df.where(uniform(seed, k, "copy") < rate)
    # bounds and stages are single-row global aggregates.
    copies = sources.crossJoin(bounds).crossJoin(stages)
    new_id = F.col("_max") + (k - F.col("_min")) + 1
    company = F.col(rules.company_col)
    changes = {
        rules.company_col: F.when(variant == 1, F.upper(company))
        .when(variant == 2, F.concat(F.lit("  "), strip(company), F.lit("  ")))
        .otherwise(company),
        rules.id_col: F.format_string("D-%09d", F.col("_top") + (k - F.col("_min")) + 1),
        "copy_of": k,
    }
    if "deal_stage" in df.columns:
        place = F.pmod(F.xxhash64(F.lit(seed), k, F.lit("stage")), F.size("_stages")).cast("int")
        changes["deal_stage"] = F.when((variant == 3) & (F.size("_stages") > 0), F.get("_stages", place)).otherwise(F.col("deal_stage"))
    copies = copies.withColumns(changes).withColumn(key, new_id.cast(df.schema[key].dataType))
    originals = df.withColumn("copy_of", F.lit(None).cast(df.schema[key].dataType))
    return originals.unionByName(copies.select(*originals.columns))


#: Chance of each wrong spelling, by field.
VARIANT_RATES = {"industry": 0.30, "deal_type": 0.20, "source": 0.20, "deal_stage": 0.20, "focus_area": 0.25}


def inject_variants(df: DataFrame, synonyms: DataFrame, as_of: str, seed: int = DEFAULT_SEED, key: str = "row_id") -> DataFrame:
    """Plant wrong spellings, padding, broken contacts, shifted dates, outliers and sign flips.

    Every kind of defect is drawn by itself from (seed, row, kind) where its
    column holds a value; ``defects`` lists a row's kinds in the order below,
    and the last one drawn for a column decides its value. Spellings are
    aliases from ``synonyms`` (field, alias, canonical); a focus area gets an
    alias of its own canonical value.
    """
    k = F.col(key)
    lists = synonyms.where("field is not null and alias is not null").groupBy("field").agg(F.array_sort(F.collect_set("alias")).alias("a"))
    same = (
        synonyms.where("field = 'focus_area' and alias is not null and canonical is not null")
        .groupBy("canonical").agg(F.array_sort(F.collect_set("alias")).alias("a"))
    )
    # Two single rows: all aliases of a field, and of each focus area.
    known = lists.agg(F.map_from_entries(F.collect_list(F.struct("field", "a"))).alias("_any"))
    known = known.crossJoin(same.agg(F.map_from_entries(F.collect_list(F.struct("canonical", "a"))).alias("_same")))

    def pick(aliases: Column, kind: str) -> Column:
        return F.element_at(aliases, (F.floor(uniform(seed, k, f"pick:{kind}") * F.size(aliases)) + 1).cast("int"))

    def day(start: Column, sign: int, kind: str) -> Column:
        shift = (F.floor(uniform(seed, k, f"pick:{kind}") * 336) + 30).cast("int") * sign
        return F.date_format(F.date_add(start, shift), "yyyy-MM-dd")

    sourced = F.when(F.col("date_sourced").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("date_sourced").try_cast("date"))
    kinds = [
        (f, f, rate, pick(F.col("_any")[f] if f != "focus_area" else F.col("_same")[F.col(f)], f)) for f, rate in VARIANT_RATES.items()
    ] + [
        ("stage_early", "stage_date", 0.05, day(sourced, -1, "stage_early")),
        ("stage_future", "stage_date", 0.05, day(F.lit(as_of).cast("date"), 1, "stage_future")),
        ("revenue", "revenue_usd", 0.03, 5e8 + uniform(seed, k, "pick:revenue") * 1.5e9),
        ("ebitda", "ebitda_usd", 0.03, -F.abs("ebitda_usd")),
        ("email_at", "contact_email", 0.08, F.replace(F.col("contact_email"), F.lit("@"), F.lit(" at "))),
        ("email_na", "contact_email", 0.05, F.lit("N/A")),
        ("phone_empty", "contact_phone", 0.10, F.lit("")),
        ("phone_tbd", "contact_phone", 0.05, F.lit("TBD")),
        ("company_pad", "company_name", 0.10, F.concat(F.lit("  "), F.col("company_name"), F.lit("  "))),
        ("contact_pad", "primary_contact", 0.08, F.concat(F.lit(" "), F.col("primary_contact"))),
    ]
    values, drawn = {}, []
    for kind, column, rate, value in kinds:
        held = F.col(column).isNotNull() & (~F.isnan(column) if column in ("revenue_usd", "ebitda_usd") else F.lit(True))
        hit = held & value.isNotNull() & (uniform(seed, k, f"variant:{kind}") < rate)
        values[column] = F.when(hit, value).otherwise(values.get(column, F.col(column)))
        drawn.append(F.when(hit, F.lit(kind)))
    return df.crossJoin(known).select(
        *[values.get(c, F.col(c)).alias(c) for c in df.columns], F.array_compact(F.array(*drawn)).alias("defects")
    )


def rule_recall(
    cleaned: DataFrame,
    rules: RuleSet,
    seed: int = DEFAULT_SEED,
    rates: Mapping[str, float] = DEFAULT_NULL_RATES,
    rate: float = DEFAULT_DUPLICATE_RATE,
    key: str = "row_id",
) -> DataFrame:
    """How many planted nulls and duplicate copies the checks find.

    Nulls: injected cells are counted where the input was non-null and the
    draw fell under the rate; detection is the rise in the null profile's
    counts. Duplicates: copies added, detected when the duplicate flag marks
    them.
    """
    listed = [c for c in rates if c in cleaned.columns]
    k = F.col(key)
    injected_cells = cleaned.agg(
        sum(
            (F.count_if(F.col(c).isNotNull() & (uniform(seed, k, f"null:{c}") < rates[c])) for c in listed),
            F.lit(0),
        ).alias("injected")
    )
    with_nulls = inject_nulls(cleaned, rates, seed, key)
    before = null_profile(cleaned.select(*listed), only_with_nulls=False)
    after = null_profile(with_nulls.select(*listed), only_with_nulls=False)
    rise = (
        after.alias("a")
        .join(before.alias("b"), "column_name")
        .agg(F.coalesce(F.sum(F.col("a.null_count") - F.col("b.null_count")), F.lit(0)).alias("detected"))
    )
    nulls = injected_cells.crossJoin(rise).select(F.lit("null_cell").alias("kind"), "injected", "detected")

    with_dups = inject_duplicates(with_nulls, rules, rate, seed, key)
    flags = flag_duplicates(with_dups, rules).select(key, "is_duplicate")
    marked = with_dups.select(key, "copy_of").join(flags, key)
    dups = marked.agg(
        F.count_if(F.col("copy_of").isNotNull()).alias("injected"),
        F.count_if(F.col("copy_of").isNotNull() & F.col("is_duplicate")).alias("detected"),
    ).select(F.lit("duplicate_row").alias("kind"), "injected", "detected")

    both = nulls.unionByName(dups)
    return both.select(
        "kind",
        F.col("injected").cast("long"),
        F.col("detected").cast("long"),
        (F.col("detected").cast("double") / F.nullif(F.col("injected"), F.lit(0))).alias("recall"),
    )
