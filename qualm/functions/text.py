"""Text expressions shared by the profiling, scoring and cleaning operators.

Every helper returns a Spark ``Column`` built from built-in functions, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
# Written with \x{...} escapes so the same class reads identically in
# Java regular expressions (Spark) and RE2 (DuckDB).
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITE_SPACE = rf"\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"
BLANK = rf"\A{WHITE_SPACE_CLASS}*\z"
# The same characters as a plain string, for btrim: it removes them from both
# ends in one pass over the edges, without scanning long values.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
ASCII_WHITE_SPACE_CHARS = "\t\n\x0b\x0c\r "

# Split points for title-casing: between a non-letter and the letter after it.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    btrim compares each edge with every character of its list. Text with as
    many bytes as characters is ASCII, for which a list of six will do.
    """
    c = _col(c)
    ascii_only = F.octet_length(c) == F.char_length(c)
    return F.btrim(c, F.when(ascii_only, ASCII_WHITE_SPACE_CHARS).otherwise(WHITE_SPACE_CHARS))


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only, as SQL ``TRIM`` does."""
    return F.btrim(_col(c), F.lit(" "))


def norm_key(c: Column | str) -> Column:
    """Lower-cased, stripped text with null read as '' (a grouping key)."""
    return F.lower(strip(F.coalesce(_col(c), F.lit(""))))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or only white space; null for null."""
    return _col(c).rlike(BLANK)


def blank_to_null(c: Column | str) -> Column:
    """Strip edge white space and turn the empty result into null."""
    return F.nullif(strip(c), F.lit(""))


def title_case(c: Column | str) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case the rest.

    ``bio-tech`` becomes ``Bio-Tech`` and ``o'neil 3d`` becomes ``O'Neil 3D``
    (Spark's ``initcap`` alone only starts words after spaces).
    """
    pieces = F.split(F.lower(_col(c)), _WORD_START)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def display_label(name: Column | str) -> Column:
    """A column name shown to people: ``contact_email`` gives ``Contact Email``."""
    return title_case(F.replace(_col(name), F.lit("_"), F.lit(" ")))
