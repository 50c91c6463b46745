"""Date expressions over ISO text dates.

Dates arrive as text. A date value is text that is exactly ``YYYY-MM-DD`` and
names a real calendar day; anything else (other layouts, junk, impossible
days such as 2023-02-30) is no date. Parsing never throws, even with ANSI mode
on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """DateType value of exact ISO text, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def iso_date_text(c: Column | str) -> Column:
    """The stripped text when it is an exact ISO date of a real day, else null."""
    s = strip(c)
    return F.when(iso_date(s).isNotNull(), s)


def after(d: Column, as_of: str) -> Column:
    """True when date ``d`` lies after ``as_of`` (ISO text); null when d is null."""
    return d > F.lit(as_of).cast("date")
