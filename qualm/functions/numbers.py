"""Numeric expressions: NaN handling and the two rounding conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing number, not a value: read it as null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def exists(c: Column | str) -> Column:
    """True when a number is present (neither null nor NaN)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def r1(x: Column) -> Column:
    """Round to one decimal with ties to even: x * 10 rounded, divided by 10.

    81.25 gives 81.2, matching the half-even rounding of the scores.
    """
    return F.rint(x * 10.0) / 10.0


def round_half_up1(x: Column) -> Column:
    """Round to one decimal with halves away from zero (SQL ``ROUND(x, 1)``)."""
    return F.round(x, 1)


def pct(part: Column, whole: Column) -> Column:
    """r1(part / whole * 100), null when whole is 0 or null."""
    return r1(part.cast("double") / F.nullif(whole, F.lit(0)).cast("double") * 100.0)


def pct_guarded(part: Column, whole: Column) -> Column:
    """r1(part / max(whole, 1) * 100): an empty denominator scores 0."""
    return r1(part.cast("double") / F.greatest(whole, F.lit(1)).cast("double") * 100.0)
