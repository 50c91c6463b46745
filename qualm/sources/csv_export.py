"""Ingest of raw CSV export lines into typed deal rows, with a quarantine.

Input is one row per physical line: ``(export_id, line_no, line)``. Every
step is a per-line expression, but for a join with each file's header; no file
is ever read whole by one task.

Splitting: a field is a run of characters that are neither commas nor
double quotes, or quoted segments (which may hold commas); fields are
separated by the commas between them. The pattern's alternatives start with
different characters and its quantifiers are possessive, so matching is
linear in the line length and repeats once per run, not once per character. A field
wrapped in quotes loses them and each doubled quote becomes one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import BLANK

# Export columns in header order.
EXPORT_COLUMNS = (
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
)
MONEY_COLUMNS = ("revenue_usd", "ebitda_usd", "deal_size_usd")
HEADER = ",".join(EXPORT_COLUMNS)

# Field values read as missing (exact, case-sensitive): the usual CSV
# missing-value tokens.
MISSING_TOKENS = (
    "",
    "N/A",
    "NA",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A plain signed decimal number, exponent allowed.
PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# One field (group 1) after its comma; the line gets one in front, so that an empty first field counts.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+)'

REJECT_BLANK = "blank"
REJECT_HEADER = "header"
REJECT_QUOTE = "unbalanced_quote"
REJECT_FIELDS = "field_count"


@dataclass(frozen=True)
class ExportIngest:
    rows: DataFrame
    rejects: DataFrame


def _clean_line() -> Column:
    """The line without a trailing carriage return and, on line 1, without a byte-order mark."""
    no_cr = F.regexp_replace(F.col("line"), "\r\\z", "")
    return F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, "\\A\ufeff", "")).otherwise(no_cr)


def _fields(text: Column) -> Column:
    """Split at commas outside double quotes (array of raw, still-quoted fields).

    Only used on lines whose quotes are balanced.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def _unquote(f: Column) -> Column:
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(f)


def _quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def parse_export_lines(lines: DataFrame) -> ExportIngest:
    """Turn export lines into typed rows and a quarantine of the lines that cannot be rows.

    Line 1 of each export is its header and yields nothing. A data line is
    quarantined, for the first reason that applies, when it is blank, equals
    the header, has an odd number of double quotes, or does not split into
    exactly 21 fields.
    """
    cleaned = lines.select("export_id", "line_no", "line", _clean_line().alias("_text"))
    headers = cleaned.where("line_no = 1").groupBy(F.col("export_id").alias("_export")).agg(F.min("_text").alias("_header"))
    staged = cleaned.where("line_no > 1").join(headers, F.col("export_id") == F.col("_export"), "left")
    staged = staged.withColumn("_fields", _fields(F.col("_text")))
    reason = (
        F.when(F.col("_text").rlike(BLANK), F.lit(REJECT_BLANK))
        .when(F.col("_text") == F.coalesce("_header", F.lit(HEADER)), F.lit(REJECT_HEADER))
        .when(_quote_count(F.col("_text")) % 2 == 1, F.lit(REJECT_QUOTE))
        .when(F.size("_fields") != len(EXPORT_COLUMNS), F.lit(REJECT_FIELDS))
    )
    classified = staged.withColumn("_reason", reason)

    rejects = classified.where(F.col("_reason").isNotNull()).select(
        "export_id", "line_no", "line", F.col("_reason").alias("reason")
    )

    good = classified.where(F.col("_reason").isNull())
    values = []
    for i, name in enumerate(EXPORT_COLUMNS):
        raw = _unquote(F.col("_fields")[i])
        v = F.when(~raw.isin(list(MISSING_TOKENS)), raw)
        if name in MONEY_COLUMNS:
            v = F.when(v.rlike(PLAIN_NUMBER), v.try_cast("double"))
        values.append(v.alias(name))
    rows = good.select("export_id", "line_no", *values)
    return ExportIngest(rows=rows, rejects=rejects)
