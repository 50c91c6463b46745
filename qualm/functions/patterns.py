"""Pattern tests for contact e-mail addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed address: local part, '@', domain labels, a dot and a top-level
# domain of two or more ASCII letters. Anchored with \A...\z so the whole value
# must match (no trailing newline allowance).
EMAIL_PATTERN = r"\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Loose SQL shape of something@something.xx, the test of LIKE '%_@_%.__%':
# one character before an '@', then at least one character, a '.', and at
# least two characters after it. Any character counts, spaces included.
LOOSE_EMAIL_LIKE = "%_@_%.__%"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_well_formed(c: Column | str) -> Column:
    """Whole-value match of the address pattern; null for null."""
    return _col(c).rlike(EMAIL_PATTERN)


def email_loose_shape(c: Column | str) -> Column:
    """The loose SQL shape test; null for null."""
    return _col(c).like(LOOSE_EMAIL_LIKE)
