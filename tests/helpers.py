"""Small hand-built deal tables for unit tests."""

from __future__ import annotations

import datetime as dt

from qualm.ruleset import CheckedField, RuleSet
from qualm.sources.tables import DEAL_COLUMNS

DEAL_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'row_id' else 'double' if c.endswith('_usd') else 'timestamp_ntz' if c == 'loaded_at' else 'string'}"
    for c in DEAL_COLUMNS
)

TIERS = (
    ("deal_id", "critical"), ("company_name", "critical"), ("industry", "critical"), ("deal_type", "critical"),
    ("deal_stage", "critical"), ("deal_owner", "critical"), ("date_sourced", "critical"),
    ("focus_area", "important"), ("source", "important"), ("revenue_usd", "important"),
    ("ebitda_usd", "important"), ("deal_size_usd", "important"), ("primary_contact", "important"),
    ("contact_email", "important"),
)


def sample_rules(as_of: str = "2026-04-09") -> RuleSet:
    """A compact rule set made up for tests (small domains and synonym maps)."""
    return RuleSet(
        fields=tuple(CheckedField(f, t, i + 1) for i, (f, t) in enumerate(TIERS)),
        domains={
            "industry": ("Healthcare", "Education", "Business Services"),
            "focus_area": ("Dental Services", "Home Care"),
            "deal_type": ("Platform", "Add-On", "Carve-Out"),
            "deal_stage": ("Screened", "First Call", "Declined"),
            "source": ("Banker", "Referral"),
        },
        synonyms={
            "industry": {"healthcare": "Healthcare", "hc": "Healthcare", "education": "Education"},
            "deal_type": {"platform": "Platform", "add-on": "Add-On", "bolt-on": "Add-On"},
            "deal_stage": {"screened": "Screened", "screening": "Screened", "declined": "Declined"},
            "source": {"banker": "Banker", "referral": "Referral"},
            "focus_area": {"dental": "Dental Services"},
        },
        as_of=as_of,
    )


def base_row(row_id: int, **overrides) -> dict:
    """A clean deal; keyword arguments replace single fields."""
    row = {
        "row_id": row_id,
        "deal_id": f"D-{row_id:09d}",
        "company_name": f"Company {row_id}",
        "industry": "Healthcare",
        "focus_area": "Home Care",
        "deal_type": "Platform",
        "source": "Banker",
        "intermediary": "Firm A",
        "deal_stage": "Screened",
        "deal_owner": "Owner A",
        "date_sourced": "2024-01-10",
        "date_reviewed": "2024-01-20",
        "stage_date": "2024-02-01",
        "revenue_usd": 10_000_000.0,
        "ebitda_usd": 2_000_000.0,
        "deal_size_usd": 20_000_000.0,
        "primary_contact": "Pat Example",
        "contact_email": "pat@example.com",
        "contact_phone": "(555) 555-0100",
        "city": "Town",
        "state": "TX",
        "notes": "",
        "loaded_at": dt.datetime(2024, 1, 11, 9, 0, 0),
    }
    row.update(overrides)
    return row


def deals_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in DEAL_COLUMNS) for r in rows], DEAL_SCHEMA)
