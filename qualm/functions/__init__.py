"""Column expressions used across the library (text, numbers, dates, patterns)."""

from .dates import after, iso_date, iso_date_text
from .numbers import exists, nan_to_null, pct, pct_guarded, r1, round_half_up1
from .patterns import EMAIL_PATTERN, email_loose_shape, email_well_formed
from .text import (
    blank_to_null,
    display_label,
    is_blank,
    norm_key,
    strip,
    strip_spaces,
    title_case,
)

__all__ = [
    "EMAIL_PATTERN",
    "after",
    "blank_to_null",
    "display_label",
    "email_loose_shape",
    "email_well_formed",
    "exists",
    "is_blank",
    "iso_date",
    "iso_date_text",
    "nan_to_null",
    "norm_key",
    "pct",
    "pct_guarded",
    "r1",
    "round_half_up1",
    "strip",
    "strip_spaces",
    "title_case",
]
