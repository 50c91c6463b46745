"""Ready-made quality queries over a data folder of Parquet tables.

Each function takes a Spark session and the folder holding the tables
(``deals``, ``domains``, ``synonyms``, ``field_tiers`` and, for the second
rule set, ``orders``, ``lineitem``, ``customer``, ``documents``, ``events``)
and returns a lazy DataFrame. The CRM rule set is read from the rule tables;
the audit date defaults to 2026-04-09.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import iso_date, norm_key, pct, strip
from ..operators import dependencies, funnel, inject, profile, remediate, rules as accuracy, score, similar, validate
from ..ruleset import DEFAULT_AS_OF, CheckedField, RuleSet
from ..sources.csv_export import parse_export_lines
from ..session import tune_session
from ..sources.io import materialize, new_run_dir, write_json
from ..sources.tables import read_deals, read_ruleset, read_table, stream_source
from ..streaming.dedup import read_dedup_table, start_dedup_stream
from ..streaming.monitor import read_monitor_results, start_quality_monitor
from . import jobs


# Queries that only need column names and limits, not the rule tables.
_KEYS_ONLY = RuleSet(fields=(), domains={})


def _deals_and_rules(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, RuleSet]:
    tune_session(spark)
    return read_deals(spark, data_dir), read_ruleset(spark, data_dir, as_of=as_of)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tune_session(spark)
    return read_table(spark, data_dir, name)


# --- profiling -------------------------------------------------------------


def completeness_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many deals rows hold a real value in each checked field."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return profile.completeness_by_field(deals, rules)


def consistency_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-null categorical values that match the allowed list after trimming."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return profile.consistency_by_field(deals, rules)


def domain_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored values per categorical field against the allowed count."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return profile.domain_cardinality(deals, rules)


def invalid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five distinct invalid values per categorical field, in table order."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return profile.invalid_examples(deals, rules, k=5)


def nonstandard_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every out-of-list value (untrimmed) of four categorical fields."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return profile.nonstandard_values(deals, rules)


def accuracy_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked, valid and invalid rows per accuracy rule."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return profile.accuracy_by_rule(deals, rules)


def uniqueness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sharing their normalised company and sourcing date with another row."""
    return profile.uniqueness_profile(_table(spark, data_dir, "deals"), _KEYS_ONLY)


def duplicate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten distinct normalised company names among duplicate rows."""
    return profile.duplicate_examples(_table(spark, data_dir, "deals"), _KEYS_ONLY, k=10)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (lower(trim(company)), date_sourced) groups with their ids."""
    return profile.duplicate_groups(_table(spark, data_dir, "deals"), _KEYS_ONLY)


def duplicate_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of repeated SQL-normalised groups, one row per member."""
    return profile.duplicate_group_members(_table(spark, data_dir, "deals"), _KEYS_ONLY)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of a repeated (company, date_sourced) key."""
    return profile.duplicate_rows(_table(spark, data_dir, "deals"), _KEYS_ONLY)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and profiling time of deals."""
    return profile.table_summary(_table(spark, data_dir, "deals"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of each deals column that holds nulls."""
    return profile.null_profile(_table(spark, data_dir, "deals"))


def sql_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts of seven fields with SQL conventions."""
    return profile.sql_completeness_check(_table(spark, data_dir, "deals"))


def repeated_deal_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal ids held by more than one row, with the rows holding them."""
    return profile.repeated_values(_table(spark, data_dir, "deals"), "deal_id", "row_id")


def repeated_deal_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose deal id other rows hold too, one row each."""
    return profile.repeated_members(_table(spark, data_dir, "deals"), F.col("deal_id"), "row_id", "row_id")


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every deals column."""
    return profile.approx_distinct_values(_table(spark, data_dir, "deals"))


# --- scores ----------------------------------------------------------------


def record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row completeness, consistency, accuracy and quality score."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return score.record_scores(deals, rules)


def dimension_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table completeness, consistency and accuracy scores."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return score.dimension_scores(deals, rules)


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's quality scorecard and composite."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return score.scorecard(deals, rules)


def critical_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-style one-row scorecard of critical fields."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return profile.critical_scorecard(deals, rules)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, min and max of record quality scores."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return score.score_summary(score.with_record_scores(deals, rules))


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per quality-score band."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return score.score_bands(score.with_record_scores(deals, rules))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of record quality scores."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return score.score_quantiles(score.with_record_scores(deals, rules))


def _owner_group():
    return F.nullif(strip("deal_owner"), F.lit(""))


def _month_group():
    return F.when(iso_date("date_sourced").isNotNull(), F.substring("date_sourced", 1, 7))


def scorecard_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard per deal owner (stripped; null and blank owners together)."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return score.grouped_scorecard(deals.withColumn("_owner", _owner_group()), rules, ["_owner"]).withColumnRenamed(
        "_owner", "deal_owner"
    )


def scorecard_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard per sourcing month; rows without a valid sourcing date together."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return score.grouped_scorecard(deals.withColumn("month", _month_group()), rules, ["month"])


def scorecard_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard per canonical deal stage, to see whether quality degrades later in the funnel; scores use stored values."""
    deals, rules = _deals_and_rules(spark, data_dir)
    staged = remediate.with_canonical(deals, rules, ["deal_stage"]).withColumn("_stage", remediate.standardized("deal_stage"))
    return score.grouped_scorecard(staged.select(*deals.columns, "_stage"), rules, ["_stage"]).withColumnRenamed("_stage", "deal_stage")


def completeness_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of every checked field per deal owner."""
    deals, rules = _deals_and_rules(spark, data_dir)
    out = profile.completeness_by_group(deals.withColumn("_owner", _owner_group()), rules, "_owner", F.col("_owner"))
    return out.withColumnRenamed("_owner", "deal_owner")


# --- row-level rules and violations ----------------------------------------


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, pass or fail of each accuracy rule."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return profile.rule_flags(deals, rules)


def future_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with a date after the audit date."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return validate.future_date_rows(deals, rules)


def date_sequence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals reviewed before they were sourced."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return validate.date_sequence_rows(deals, rules)


def revenue_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with revenue outside one to two hundred million dollars."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return validate.revenue_outlier_rows(deals, rules)


def negative_ebitda_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with negative EBITDA and their margin."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return validate.negative_ebitda_rows(deals, rules)


def loose_email_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals whose e-mail fails even the loose shape test."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return validate.loose_email_rows(deals, rules)


# --- cleaning --------------------------------------------------------------


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with every text column stripped and empty text nulled."""
    return remediate.trim_strings(_table(spark, data_dir, "deals"))


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five categorical fields mapped to canonical values."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return remediate.standardize_categories(deals, rules).select("row_id", *rules.standardized_fields)


def flag_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, whether the contact e-mail is well formed."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return remediate.flag_emails(deals, rules)


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, whether it repeats an earlier record's key."""
    return remediate.flag_duplicates(_table(spark, data_dir, "deals"), _KEYS_ONLY)


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first record of each key, whole and unchanged."""
    return remediate.deduplicate(_table(spark, data_dir, "deals"), _KEYS_ONLY)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three date columns as ISO text or null."""
    rules = _KEYS_ONLY
    return remediate.coerce_dates(_table(spark, data_dir, "deals"), rules).select("row_id", *rules.date_cols)


def flag_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, INVALID_SEQUENCE, else FUTURE_DATE, else ''."""
    return remediate.flag_dates(_table(spark, data_dir, "deals"), _KEYS_ONLY)


def flag_dates_future_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, FUTURE_DATE, else INVALID_SEQUENCE, else ''."""
    return remediate.flag_dates(_table(spark, data_dir, "deals"), _KEYS_ONLY, future_first=True)


def flag_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, revenue-outlier and negative-EBITDA codes."""
    return remediate.flag_financials(_table(spark, data_dir, "deals"), _KEYS_ONLY)


def remediation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a cleaning run changes and flags, per step and field."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return remediate.remediation_log(deals, rules)


def standardization_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spellings that standardisation rewrites, with counts."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return remediate.standardization_changes(deals, rules)


def unmapped_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings no synonym covers."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return remediate.unmapped_category_values(deals, rules)


# --- second rule set over other tables -------------------------------------


def orders_uniqueness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders sharing customer and order date with another order."""
    return profile.key_uniqueness_profile(_table(spark, data_dir, "orders"), ["o_custkey", "o_orderdate"])


def lineitem_ship_before_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines shipped before their order was placed."""
    return validate.ship_before_order_rows(_table(spark, data_dir, "lineitem"), _table(spark, data_dir, "orders"))


def customer_negative_balance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose account balance is negative."""
    return validate.negative_value_rows(
        _table(spark, data_dir, "customer"), "c_acctbal", ["c_custkey", "c_name", "c_acctbal"]
    )


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose stripped, lower-cased text repeats."""
    return profile.text_duplicate_groups(_table(spark, data_dir, "documents"), "text", "doc_id")


def document_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose stripped, lower-cased text other documents hold too, one row each."""
    return profile.repeated_members(_table(spark, data_dir, "documents"), norm_key("text"), "doc_id", "doc_id")


def events_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every events column."""
    return profile.null_profile(_table(spark, data_dir, "events"), only_with_nulls=False)



#: Values that orders may hold in their categorical columns.
ORDER_DOMAINS = {
    "o_orderstatus": ("F", "O", "P"),
    "o_orderpriority": ("1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW"),
}


# --- report, jobs and comparison tables ------------------------------------


def profile_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiling run: writes the report and scored rows, returns the scorecard."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return jobs.profile_deals(spark, deals, rules, new_run_dir(spark, "profile_deals"))


def remediate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning run: writes cleaned rows and the change log, returns the cleaned rows."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return jobs.remediate_deals(spark, deals, rules, new_run_dir(spark, "remediate_deals"))


def audit_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning then re-profiling: returns cleaned rows with their record scores."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return jobs.audit_deals(spark, deals, rules, new_run_dir(spark, "audit_deals"))


def quality_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before/after tables from saved reports; returns the scorecard comparison."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return jobs.quality_dashboard_tables(spark, deals, rules, new_run_dir(spark, "quality_dashboard_tables"))


def _cleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, RuleSet]:
    """Raw deals, cleaned deals and the rules.

    Cleaned rows feed several aggregates; they are written once as a table in
    the shared folder and read back, which cuts the lineage so the
    de-duplication shuffle is not recomputed per aggregate.
    """
    deals, rules = _deals_and_rules(spark, data_dir)
    return deals, materialize(remediate.remediate(deals, rules).cleaned, "cleaned_deals"), rules


def _cleaned_for_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, RuleSet]:
    """Raw deals, cleaned deals with the columns that scores read, and the rules."""
    deals, rules = _deals_and_rules(spark, data_dir)
    cleaned = remediate.cleaned_columns(deals, rules, accuracy.rule_columns(deals.columns, rules))
    return deals, materialize(cleaned, "cleaned_deals"), rules


def cleaned_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of the cleaned deals, with their row count."""
    _, cleaned, rules = _cleaned_for_scores(spark, data_dir)
    return score.grouped_scorecard(cleaned, rules)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histograms of record scores before and after cleaning."""
    deals, cleaned, rules = _cleaned_for_scores(spark, data_dir)
    return score.score_histogram(
        jobs.score_phases(score.with_record_scores(deals, rules), score.with_record_scores(cleaned, rules))
    )


def remediate_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-clean until a pass changes nothing; one row per pass."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return jobs.remediate_until_stable(spark, deals, rules, new_run_dir(spark, "remediate_until_stable"))


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that cleaning changes and every record it drops, with the one kept."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return jobs.change_history(spark, deals, rules, new_run_dir(spark, "change_history"))


def golden_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated records of each deal merged into one, gaps in the first filled from the others; writes the merged rows."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return materialize(remediate.merge_records(deals, rules), "golden_deals")


def deal_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage in which each deal was recorded, from when until when."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return funnel.stage_history(deals, rules)


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals and their size by stage and source with subtotals, after cleaning and as stored."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return funnel.funnel_report(deals, rules)


#: Columns of deals that may determine one another.
CATEGORY_COLUMNS = ("industry", "focus_area", "deal_type", "source", "intermediary", "deal_stage", "deal_owner", "city", "state")


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each category column of the cleaned deals determines each other one, and how many deals break the pattern."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return dependencies.dependencies(remediate.cleaned_columns(deals, rules, CATEGORY_COLUMNS), CATEGORY_COLUMNS)


def suggest_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest known category for every spelling that the synonym table lacks."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return similar.suggest_synonyms(deals, rules)


def near_duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names one typing slip apart, with the deals under each."""
    return similar.near_duplicate_names(_table(spark, data_dir, "deals"), "company_name")


# --- CSV export ingest ------------------------------------------------------


def ingest_crm_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the second CRM's CSV export lines (bad lines quarantined)."""
    return jobs.ingest_crm_export(
        spark, _table(spark, data_dir, "crm_export_lines"), new_run_dir(spark, "ingest_crm_export")
    )


def consolidate_crms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals of both CRM instances, cleaned together, one record for each company and sourcing date."""
    deals, rules = _deals_and_rules(spark, data_dir)
    rules = replace(rules, future_dates_first=True)
    return jobs.consolidate_crms(spark, deals, _table(spark, data_dir, "crm_export_lines"), rules, new_run_dir(spark, "consolidate_crms"))


def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export data lines that cannot become rows, with the reason."""
    return parse_export_lines(_table(spark, data_dir, "crm_export_lines")).rejects


def export_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and scorecard of the parsed export rows."""
    rules = read_ruleset(spark, data_dir)
    rows = parse_export_lines(_table(spark, data_dir, "crm_export_lines")).rows
    return score.grouped_scorecard(rows, rules)


# --- defect injection -------------------------------------------------------


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with planted missing values at the default per-column rates, seed 42."""
    return inject.inject_nulls(_table(spark, data_dir, "deals"), seed=inject.DEFAULT_SEED)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals plus reproducible near-copies of about 5% of rows, seed 42."""
    deals, rules = _deals_and_rules(spark, data_dir)
    return inject.inject_duplicates(deals, rules, seed=inject.DEFAULT_SEED)


def inject_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with planted spellings, padding, broken contacts, dates and amounts, to test the rules."""
    return inject.inject_variants(_table(spark, data_dir, "deals"), _table(spark, data_dir, "synonyms"), DEFAULT_AS_OF)


def rule_recall_on_injected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the null and duplicate checks on defects planted into cleaned deals."""
    _, cleaned, rules = _cleaned(spark, data_dir)
    return inject.rule_recall(cleaned, rules, seed=inject.DEFAULT_SEED)


# --- streams ------------------------------------------------------------------


def quality_monitoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deals and keep the scorecard of each load day; returns the per-day table."""
    _, rules = _deals_and_rules(spark, data_dir)
    work = new_run_dir(spark, "quality_monitoring_stream")
    query = start_quality_monitor(spark, stream_source(data_dir, "deals"), rules, work, file_glob="*")
    query.awaitTermination()
    return read_monitor_results(spark, work)


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deals and keep the first record per key; returns the kept records."""
    tune_session(spark)
    work = new_run_dir(spark, "dedup_stream")
    query = start_dedup_stream(spark, stream_source(data_dir, "deals"), _KEYS_ONLY, work, file_glob="*")
    query.awaitTermination()
    return read_dedup_table(spark, work)


# --- trends and source comparison ---------------------------------------------


def accuracy_by_load_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy rule results per week of loading (weeks start on Monday), to watch rules drift."""
    deals, rules = _deals_and_rules(spark, data_dir)
    weekly = deals.withColumn("load_week", F.to_date(F.date_trunc("week", F.col("loaded_at"))))
    return profile.accuracy_by_rule(weekly, rules, by=["load_week"])


def accuracy_by_intermediary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy rule results per advising firm (stripped; null and blank together), to find where bad records come from."""
    deals, rules = _deals_and_rules(spark, data_dir)
    firms = deals.withColumn("intermediary", F.nullif(strip("intermediary"), F.lit("")))
    return profile.accuracy_by_rule(firms, rules, by=["intermediary"])


def duplicate_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows in repeated (company, date_sourced) keys per canonical deal source.

    Shows which intake channel re-enters deals. Repeats are counted over the
    whole table, so a record repeated through another channel still counts.
    """
    deals, rules = _deals_and_rules(spark, data_dir)
    deals = remediate.with_canonical(deals.select(rules.order_by, rules.company_col, rules.date_sourced_col, "source"), rules, ["source"])
    channel = remediate.standardized("source").alias("source")
    totals = deals.groupBy(channel).agg(F.count(F.lit(1)).alias("total_records"))
    repeated = profile.duplicate_rows(deals, rules).groupBy(channel).agg(F.count(F.lit(1)).alias("duplicate_records"))
    joined = totals.join(repeated, totals["source"].eqNullSafe(repeated["source"]), "left").select(
        totals["source"], "total_records", F.coalesce("duplicate_records", F.lit(0)).alias("duplicate_records")
    )
    return joined.withColumn("duplicate_pct", pct(F.col("duplicate_records"), F.col("total_records")))


def completeness_by_load_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of every checked field per week of loading, to catch a feed that starts dropping a field."""
    deals, rules = _deals_and_rules(spark, data_dir)
    week = F.to_date(F.date_trunc("week", F.col("loaded_at")))
    return profile.completeness_by_group(deals, rules, "load_week", week)


def scorecard_by_source_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards of the deals table and of the second CRM's parsed export, side by side."""
    deals, rules = _deals_and_rules(spark, data_dir)
    export = parse_export_lines(_table(spark, data_dir, "crm_export_lines")).rows
    both = deals.withColumn("source_system", F.lit("deals")).unionByName(
        export.withColumn("source_system", F.lit("crm_export")), allowMissingColumns=True
    )
    return score.grouped_scorecard(both, rules, ["source_system"])
