"""End-to-end quality jobs: profile, remediate, audit, dashboard tables,
CSV export ingest and cleaning until stable.

Each job writes its outputs under an output folder and returns a DataFrame
read back from what it wrote. Reading the written table back cuts the
lineage: later steps start from durable files in the shared folder instead
of recomputing the whole plan, and a lost executor only costs the tasks of
the current stage.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import compare, remediate, score
from ..operators.remediate import (
    change_log_from_counts,
    counted_columns,
    remediate_counting_changes,
    remediate_with_counts,
    text_columns,
)
from ..ruleset import RuleSet, check_synonyms
from ..sources.csv_export import EXPORT_COLUMNS, parse_export_lines
from ..sources.csv_files import read_csv_table
from ..sources.io import join_path, write_csv, write_json, write_parquet
from .report import profile_document, read_report, report_completeness, report_consistency, report_scorecard


@dataclass(frozen=True)
class Outputs:
    """Where a job put its files."""

    base: str

    def path(self, name: str) -> str:
        return join_path(self.base, name)


def profile_deals(spark: SparkSession, deals: DataFrame, rules: RuleSet, out_dir: str) -> DataFrame:
    """Profile raw rows: write the nested report (JSON) and the scored rows (CSV + Parquet).

    Returns the scorecard row.
    """
    out = Outputs(out_dir)
    write_json(profile_document(deals, rules), out.path("profile_report"), single_document=True)
    scored = score.with_record_scores(deals, rules)
    write_parquet(scored, out.path("scored_rows"))
    write_csv(spark.read.parquet(out.path("scored_rows")), out.path("scored_rows_csv"))
    return report_scorecard(read_report(spark, out.path("profile_report")))


def profile_csv(spark: SparkSession, path: str, schema: T.StructType, rules: RuleSet, out_dir: str) -> DataFrame:
    """Profile headered CSV files: the report and scored rows of :func:`profile_deals`; returns the scored rows.

    Quoted fields may hold line breaks, so a file is parsed by one task; large
    exports should come as many files. The typed rows are kept as Parquet, and
    all later steps read these.
    """
    out = Outputs(out_dir)
    write_parquet(read_csv_table(spark, path, schema, multi_line=True), out.path("rows"))
    profile_deals(spark, spark.read.parquet(out.path("rows")), rules, out_dir)
    return spark.read.parquet(out.path("scored_rows"))


def change_history(spark: SparkSession, deals: DataFrame, rules: RuleSet, out_dir: str) -> DataFrame:
    """Write what cleaning changes and drops, cell by cell, as a table; return it."""
    path = join_path(out_dir, "change_history")
    write_parquet(remediate.change_history(deals, rules), path)
    return spark.read.parquet(path)


def consolidate_crms(spark: SparkSession, deals: DataFrame, lines: DataFrame, rules: RuleSet, out_dir: str) -> DataFrame:
    """Merge deals and the second CRM's export into one clean table; export lines that are no records are quarantined."""
    out = Outputs(out_dir)
    export = ingest_crm_export(spark, lines, out.path("export"))
    own = deals.select(F.lit("deals").alias("source_system"), F.lit(None).cast("long").alias("export_id"),
                       F.col(rules.order_by).alias("record_no"), *EXPORT_COLUMNS)
    other = export.select(F.lit("export").alias("source_system"), "export_id", F.col("line_no").alias("record_no"), *EXPORT_COLUMNS)
    merged = remediate.consolidate([own, other], rules, ["export_id", "record_no"])
    write_parquet(merged.select(*own.columns, "date_flag", "financial_flag", "records", "in_both"), out.path("merged"))
    return spark.read.parquet(out.path("merged"))


def remediate_deals(spark: SparkSession, deals: DataFrame, rules: RuleSet, out_dir: str) -> DataFrame:
    """Clean raw rows: write cleaned rows (Parquet + headered CSV with ISO dates) and the log (JSON).

    The Parquet table keeps, next to each cleaned row, the change counts the
    log is built from; the returned rows and the CSV carry the cleaned
    columns only. Returns the cleaned rows, read back from Parquet.
    """
    out = Outputs(out_dir)
    # One pass over the input: cleaned rows and, per survivor, the change counts of its key.
    write_parquet(remediate_with_counts(deals, rules), out.path("cleaned_with_counts"))
    stored = spark.read.parquet(out.path("cleaned_with_counts"))
    counts = counted_columns(deals, rules)
    cleaned = stored.drop(*counts)
    write_csv(cleaned, out.path("cleaned_csv"))
    log = change_log_from_counts(stored, rules, deals.columns, text_columns(deals))
    write_json(log, out.path("remediation_log"), single_document=True)
    return cleaned


def audit_deals(spark: SparkSession, deals: DataFrame, rules: RuleSet, out_dir: str) -> DataFrame:
    """Remediate, then re-profile and re-score the cleaned rows.

    Writes cleaned rows, the change log, the cleaned profile report and the
    cleaned rows with record scores; returns the scored cleaned rows.
    """
    out = Outputs(out_dir)
    cleaned = remediate_deals(spark, deals, rules, out.path("remediation"))
    write_json(profile_document(cleaned, rules), out.path("cleaned_profile_report"), single_document=True)
    write_parquet(score.with_record_scores(cleaned, rules), out.path("cleaned_scored_rows"))
    scored = spark.read.parquet(out.path("cleaned_scored_rows"))
    write_csv(scored, out.path("cleaned_scored_rows_csv"))
    return scored


@dataclass(frozen=True)
class DashboardTables:
    scorecard_comparison: DataFrame
    completeness_ranking: DataFrame
    score_histogram: DataFrame
    consistency_breakdown: DataFrame
    remediation_impact: DataFrame


def dashboard_tables(spark: SparkSession, raw_dir: str, audit_dir: str, target: float = compare.DEFAULT_TARGET
                     ) -> DashboardTables:
    """Comparison tables from the saved raw and cleaned reports, scored rows and log."""
    raw = read_report(spark, join_path(raw_dir, "profile_report"))
    cleaned = read_report(spark, join_path(audit_dir, "cleaned_profile_report"))
    log = spark.read.json(join_path(audit_dir, "remediation", "remediation_log"))
    before, after = report_scorecard(raw), report_scorecard(cleaned)
    raw_scores = spark.read.parquet(join_path(raw_dir, "scored_rows"))
    clean_scores = spark.read.parquet(join_path(audit_dir, "cleaned_scored_rows"))
    phases = score_phases(raw_scores, clean_scores)
    return DashboardTables(
        scorecard_comparison=compare.scorecard_comparison(before, after, target),
        completeness_ranking=compare.completeness_ranking(report_completeness(raw)),
        score_histogram=score.score_histogram(phases),
        consistency_breakdown=compare.consistency_breakdown(report_consistency(raw)),
        remediation_impact=compare.remediation_impact(
            raw.select(F.col("summary.total_records").alias("n")),
            cleaned.select(F.col("summary.total_records").alias("n")),
            before,
            after,
            log,
        ),
    )


def quality_dashboard_tables(spark: SparkSession, deals: DataFrame, rules: RuleSet, out_dir: str,
                             target: float = compare.DEFAULT_TARGET) -> DataFrame:
    """Profile raw rows, audit them, then build and write the comparison tables.

    Returns the scorecard comparison.
    """
    out = Outputs(out_dir)
    profile_deals(spark, deals, rules, out.path("raw"))
    audit_deals(spark, deals, rules, out.path("audit"))
    tables = dashboard_tables(spark, out.path("raw"), out.path("audit"), target)
    for name in ("completeness_ranking", "score_histogram", "consistency_breakdown", "remediation_impact",
                 "scorecard_comparison"):
        write_parquet(getattr(tables, name), out.path(f"tables/{name}"))
    return spark.read.parquet(out.path("tables/scorecard_comparison"))


def ingest_crm_export(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse export lines: write typed rows and the quarantine; return the typed rows."""
    out = Outputs(out_dir)
    result = parse_export_lines(lines)
    write_parquet(result.rows, out.path("rows"))
    write_parquet(result.rejects, out.path("rejects"))
    return spark.read.parquet(out.path("rows"))


def remediate_until_stable(spark: SparkSession, deals: DataFrame, rules: RuleSet, out_dir: str) -> DataFrame:
    """Re-clean the output until a pass drops no row and changes no value.

    Each pass is written to the shared folder and read back, so the lineage
    never grows with the number of passes. Only the per-pass counts reach the
    driver. Spellings can't alternate for ever, since circular synonyms are
    refused. Returns one row per pass; the stable rows are written under
    ``stable``.
    """
    out = Outputs(out_dir)
    check_synonyms(rules.synonym_table(spark))
    current = deals
    history = []
    for n in itertools.count(1):
        passed = remediate_counting_changes(current, rules)
        path = out.path(f"pass_{n}")
        write_parquet(passed, path)
        written = spark.read.parquet(path)
        stats = written.agg(F.count(F.lit(1)).alias("rows_out"),
                            F.coalesce(F.sum("_changed_cells"), F.lit(0)).alias("changed")).first()
        rows_in = current.count() if n == 1 else history[-1][2]
        history.append((n, rows_in, stats["rows_out"], stats["changed"]))
        current = written.drop("_changed_cells", "date_flag", "financial_flag")
        if stats["rows_out"] == rows_in and stats["changed"] == 0:
            break
    write_parquet(spark.read.parquet(out.path(f"pass_{history[-1][0]}")).drop("_changed_cells"), out.path("stable"))
    return spark.createDataFrame(history, "pass int, rows_in bigint, rows_out bigint, values_changed bigint")


def score_phases(raw_scores: DataFrame, cleaned_scores: DataFrame) -> DataFrame:
    return raw_scores.select(F.lit("before").alias("phase"), "quality_score").unionByName(
        cleaned_scores.select(F.lit("after").alias("phase"), "quality_score")
    )


__all__ = [
    "audit_deals",
    "change_history",
    "consolidate_crms",
    "dashboard_tables",
    "ingest_crm_export",
    "profile_csv",
    "profile_deals",
    "quality_dashboard_tables",
    "remediate_deals",
    "remediate_until_stable",
    "score_phases",
]
