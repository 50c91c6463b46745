"""Command line for the quality jobs.

Locally::

    python -m qualm profile --data /warehouse/crm --out /shared/qualm/profile

On a cluster, ship the package and submit its entry file::

    zip -r qualm.zip qualm
    spark-submit --py-files qualm.zip qualm/__main__.py remediate --data /warehouse/crm --out /shared/qualm/clean

Commands: profile, remediate, audit, dashboard, ingest.

``--data`` is the folder of Parquet tables (``deals``, ``domains``,
``synonyms``, ``field_tiers``, ``crm_export_lines``); ``--csv`` names headered
CSV files to read the deals from instead. ``--out`` receives the job's files. The session comes from ``spark-submit`` (master, memory,
``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from .plans import jobs
from .ruleset import DEFAULT_AS_OF
from .session import tune_session
from .sources.csv_files import read_csv_table
from .sources.io import materialize
from .sources.tables import DEAL_SCHEMA, read_deals, read_ruleset, read_table

COMMANDS = ("profile", "remediate", "audit", "dashboard", "ingest")


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="qualm", description="Data-quality jobs on Spark.")
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("--data", required=True, help="folder holding the Parquet tables")
    parser.add_argument("--csv", help="headered CSV file, or folder of such files, that holds the deals")
    parser.add_argument("--out", required=True, help="folder for the job's output files")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF, help="audit date, YYYY-MM-DD")
    return parser.parse_args(argv)


def run(args: argparse.Namespace, spark: SparkSession):
    """Run one job; returns its result DataFrame (already written under --out)."""
    tune_session(spark)
    if args.command == "ingest":
        return jobs.ingest_crm_export(spark, read_table(spark, args.data, "crm_export_lines"), args.out)
    if args.csv:
        deals = materialize(read_csv_table(spark, args.csv, DEAL_SCHEMA, multi_line=True), "csv-deals")
    else:
        deals = read_deals(spark, args.data)
    rules = read_ruleset(spark, args.data, as_of=args.as_of)
    if args.command == "profile":
        return jobs.profile_deals(spark, deals, rules, args.out)
    if args.command == "remediate":
        return jobs.remediate_deals(spark, deals, rules, args.out)
    if args.command == "audit":
        return jobs.audit_deals(spark, deals, rules, args.out)
    return jobs.quality_dashboard_tables(spark, deals, rules, args.out)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"qualm-{args.command}").getOrCreate()
    result = run(args, spark)
    result.show(20, truncate=False)
