"""Headered CSV files in and out, typed by an explicit schema.

Reading never infers types: every field is read as text, missing-value tokens
become null, and each column is cast to its declared type with ``try_cast``
(a value that does not fit becomes null instead of failing the job). Edge
white space is kept as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import nan_to_null
from .csv_export import MISSING_TOKENS


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    na_values: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read headered CSV files into ``schema``; ``na_values`` (exact text) and NaN read as null.

    Columns are found by their names in the header, in any order, and those
    that the files lack are left out. ``multi_line`` allows line breaks inside
    quotes; each file is then read by one task.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("lineSep", "\n")
        .csv(path)
    )
    tokens = list(na_values)
    out = []
    for f in schema.fields:
        if f.name not in raw.columns:
            continue
        c = F.col(f.name)
        if tokens:
            c = F.when(~c.isin(tokens), c)
        if not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        out.append(c.alias(f.name))
    return raw.select(*out)
