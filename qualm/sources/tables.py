"""Readers for the warehouse tables the quality jobs audit.

Each table is one Parquet dataset under a data folder: ``<dir>/<name>.parquet``.
Readers stay lazy so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..ruleset import DEFAULT_AS_OF, RuleSet, load_ruleset

#: Session setting: scans of fewer partitions than this are spread (unset: never).
SCAN_PARTITIONS = "spark.qualm.scanPartitions"

DEAL_COLUMNS = (
    "row_id",
    "deal_id",
    "company_name",
    "industry",
    "focus_area",
    "deal_type",
    "source",
    "intermediary",
    "deal_stage",
    "deal_owner",
    "date_sourced",
    "date_reviewed",
    "stage_date",
    "revenue_usd",
    "ebitda_usd",
    "deal_size_usd",
    "primary_contact",
    "contact_email",
    "contact_phone",
    "city",
    "state",
    "notes",
    "loaded_at",
)


#: Types of the deals columns, for files that don't carry them.
DEAL_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c == "row_id" else T.DoubleType() if c.endswith("_usd") else T.TimestampNTZType() if c == "loaded_at" else T.StringType())
    for c in DEAL_COLUMNS
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_source(data_dir: str, name: str) -> str:
    """Where a stream finds a table's files, be it one file or a folder of them.

    A stream refuses the path of a single file, but takes a pattern that only this table matches.
    """
    return os.path.join(data_dir, f"{{{name}.parquet}}")


def balanced(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer than ``min_partitions``; by default it stays as it is.

    A table stored as one file with one row group is scanned by one task;
    the rule expressions are CPU-heavy, so a session that reads such files
    can ask for a round-robin spread (``SCAN_PARTITIONS``).
    """
    if not min_partitions or df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one Parquet table of a data folder."""
    least = int(spark.conf.get(SCAN_PARTITIONS, "0"))
    return balanced(spark.read.parquet(table_path(data_dir, name)), least)


def read_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw CRM deal export, one row per exported record."""
    return read_table(spark, data_dir, "deals")


def read_ruleset(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    with_synonyms: bool = True,
) -> RuleSet:
    """Load the CRM rule set from the domains, field_tiers and synonyms tables."""
    def rule_table(name: str) -> DataFrame:
        return spark.read.parquet(table_path(data_dir, name))

    return load_ruleset(
        rule_table("domains"),
        rule_table("field_tiers"),
        rule_table("synonyms") if with_synonyms else None,
        as_of=as_of,
    )
