"""Column helpers: stripping, title case, rounding, dates, e-mail patterns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qualm.functions import email_loose_shape, email_well_formed, iso_date_text, r1, strip, title_case


def _eval(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, expected",
    [("\t a b  ", "a b"), ("　x ", "x"), ("  ", ""), (None, None), ("x\n", "x"),
     ("\x0b\x0cé\r ", "é"), ("\u2003x\x85", "x"), ("\x1fx\x1c", "\x1fx\x1c")],
)
def test_strip_unicode_white_space(spark, value, expected):
    assert _eval(spark, strip, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("bio-tech", "Bio-Tech"), ("o'neil 3d", "O'Neil 3D"), ("ADD-ON", "Add-On"), ("éducation", "Éducation"),
     ("k-12 services", "K-12 Services"), ("", "")],
)
def test_title_case(spark, value, expected):
    assert _eval(spark, title_case, value) == expected


@pytest.mark.parametrize("value, expected", [(81.25, 81.2), (81.35, 81.4), (90.5, 90.5), (99.95, 100.0)])
def test_r1_half_even(spark, value, expected):
    assert _eval(spark, r1, value, "double") == expected


@pytest.mark.parametrize(
    "value, expected",
    [("2024-02-29", "2024-02-29"), ("2023-02-29", None), (" 2024-01-05 ", "2024-01-05"), ("2024-1-5", None)],
)
def test_iso_date_text(spark, value, expected):
    assert _eval(spark, iso_date_text, value) == expected


@pytest.mark.parametrize(
    "value, strict, loose",
    [("a@b.co", True, True), ("a b@c.de", False, True), ("x at y.com", False, False), ("a@b.c", False, False),
     ("Ünï@b.co", False, True), ("a@b.co\n", False, True)],
)
def test_email_patterns(spark, value, strict, loose):
    assert _eval(spark, email_well_formed, value) is strict
    assert _eval(spark, email_loose_shape, value) is loose
