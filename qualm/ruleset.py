"""The declarative rule set that drives profiling, scoring and cleaning.

A rule set says which fields are checked for completeness (with their tier and
report position), which values each categorical field allows, which spellings
map to which allowed value, the audit date and the numeric limits.

Checked fields and allowed values are configuration, not data: they decide the
shape of the plan (which columns to test, which literal sets to match against).
They are read once on the driver with an explicit row bound and embedded in the
plan as literals. Synonyms stay a table of any size, which cleaning joins.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import norm_key
from .operators.rules import DEAL_RULES, AccuracyRule
from .sources.io import materialize

# Lists of checked fields or allowed values larger than this are refused: they
# would no longer be configuration.
MAX_RULE_ROWS = 20_000

# Audit date used by the CRM rule set unless a caller passes another one.
DEFAULT_AS_OF = "2026-04-09"


@dataclass(frozen=True)
class CheckedField:
    """A field whose completeness is measured."""

    name: str
    tier: str
    position: int


@dataclass(frozen=True)
class RuleSet:
    """Everything a quality run needs besides the audited table itself."""

    fields: tuple[CheckedField, ...]
    domains: Mapping[str, tuple[str, ...]]
    # Known spellings: a table (field, alias, canonical), or a small mapping field -> alias -> canonical.
    synonyms: DataFrame | Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    as_of: str = DEFAULT_AS_OF
    # Column holding the row's position in the export; it defines "first".
    order_by: str = "row_id"
    # Categorical fields that count toward a record's consistency score.
    record_consistency_fields: tuple[str, ...] = (
        "industry",
        "deal_type",
        "deal_stage",
        "source",
    )
    # Fields cleaned through the synonym table, in cleaning order.
    standardized_fields: tuple[str, ...] = (
        "industry",
        "focus_area",
        "deal_type",
        "deal_stage",
        "source",
    )
    # Fields whose out-of-list values the frequency check lists.
    nonstandard_fields: tuple[str, ...] = ("industry", "deal_stage", "deal_type", "source")
    # Checks behind the accuracy score, in report order.
    accuracy_rules: tuple[AccuracyRule, ...] = DEAL_RULES
    # Columns that together name a record, as stored (null equals null); empty: normalised company and sourcing date.
    unique_by: tuple[str, ...] = ()
    # Whether cleaning flags a future date before a review that precedes sourcing.
    future_dates_first: bool = False
    revenue_min: float = 1_000_000.0
    revenue_max: float = 200_000_000.0
    email_col: str = "contact_email"
    company_col: str = "company_name"
    date_sourced_col: str = "date_sourced"
    date_reviewed_col: str = "date_reviewed"
    date_cols: tuple[str, ...] = ("date_sourced", "date_reviewed", "stage_date")
    revenue_col: str = "revenue_usd"
    ebitda_col: str = "ebitda_usd"
    id_col: str = "deal_id"
    owner_col: str = "deal_owner"

    def with_as_of(self, as_of: str | _dt.date) -> RuleSet:
        return replace(self, as_of=str(as_of))

    def with_rules(self, *added: AccuracyRule) -> RuleSet:
        """The same rule set with further accuracy rules; one with a known name takes that rule's place."""
        new = {rule.name: rule for rule in added}
        kept = tuple(new.pop(rule.name, rule) for rule in self.accuracy_rules)
        return replace(self, accuracy_rules=kept + tuple(new.values()))

    def without_rules(self, *names: str) -> RuleSet:
        """The same rule set without the named accuracy rules."""
        if unknown := set(names) - {rule.name for rule in self.accuracy_rules}:
            raise ValueError(f"no such rules: {', '.join(sorted(unknown))}")
        return replace(self, accuracy_rules=tuple(rule for rule in self.accuracy_rules if rule.name not in names))

    def synonym_table(self, spark: SparkSession) -> DataFrame:
        """(field, alias, canonical), one row for each field and alias: the first canonical in sort order."""
        rows = self.synonyms
        if not isinstance(rows, DataFrame):
            listed = [(f, a, c) for f, aliases in rows.items() for a, c in aliases.items()]
            rows = F.broadcast(spark.createDataFrame(listed, "field string, alias string, canonical string"))  # as small as the mapping
        known = F.col("field").isNotNull() & F.col("alias").isNotNull() & F.col("canonical").isNotNull()
        return rows.where(known).groupBy("field", "alias").agg(F.min("canonical").alias("canonical"))

    def checked_fields(self, columns: list[str]) -> list[CheckedField]:
        """Completeness fields that exist in the audited table, in report order."""
        return [f for f in self.fields if f.name in columns]

    def domain_fields(self, columns: list[str]) -> list[str]:
        """Categorical fields with an allowed list that exist in the table, in table order."""
        return [c for c in columns if c in self.domains]


def _bounded_rows(df: DataFrame, what: str, max_rows: int) -> list:
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"{what} has more than {max_rows} rows; rule tables are configuration "
            "and must stay small enough to embed in the plan"
        )
    return rows


def check_synonyms(synonyms: DataFrame) -> None:
    """Refuse spellings that lead back to themselves, which repeated cleaning could never settle.

    ``synonyms`` (field, alias, canonical) holds each field and alias once.
    Aliases whose canonical value is no further alias are dropped until none
    is left or nothing more can go; what stays leads into a circle.
    """
    following = norm_key("canonical")
    links = synonyms.select("field", "alias", following.alias("next")).where(F.col("alias") != F.col("next"))
    left = links.count()
    while left:
        further = links.select("field", F.col("alias").alias("next"))
        links = materialize(links.join(further, ["field", "next"], "left_semi").select("field", "alias", "next"), "synonym-links")
        before, left = left, links.count()
        if left == before:
            circle = links.orderBy("field", "alias").first()
            raise ValueError(f"circular synonyms of {circle['field']}: {circle['alias']} -> {circle['next']} -> ...")


def load_ruleset(
    domains: DataFrame,
    field_tiers: DataFrame,
    synonyms: DataFrame | None = None,
    as_of: str = DEFAULT_AS_OF,
    max_rows: int = MAX_RULE_ROWS,
    **options,
) -> RuleSet:
    """Build a RuleSet from the rule tables.

    ``domains(field, value)``, ``field_tiers(field, tier, position)`` and
    optionally ``synonyms(field, alias, canonical)``, which is only read where
    cleaning needs it. Repeated rows are tolerated; for one (field, alias) the
    first canonical in sort order wins.
    """
    dom_rows = _bounded_rows(
        domains.select("field", "value").where("field IS NOT NULL AND value IS NOT NULL").distinct(),
        "domains",
        max_rows,
    )
    dom: dict[str, set[str]] = {}
    for r in dom_rows:
        dom.setdefault(r["field"], set()).add(r["value"])

    tier_rows = _bounded_rows(
        field_tiers.select("field", "tier", "position").where("field IS NOT NULL").distinct(),
        "field_tiers",
        max_rows,
    )
    seen: dict[str, CheckedField] = {}
    for r in sorted(tier_rows, key=lambda r: (r["position"] is None, r["position"], r["field"])):
        seen.setdefault(r["field"], CheckedField(r["field"], r["tier"], r["position"]))
    fields = tuple(seen.values())

    return RuleSet(
        fields=fields,
        domains={k: tuple(sorted(v)) for k, v in dom.items()},
        synonyms={} if synonyms is None else synonyms,
        as_of=as_of,
        **options,
    )
