"""Cleaned rows written as CSV read back exactly; missing tokens read as null."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from conftest import rows_of
from qualm.operators.remediate import remediate
from qualm.sources.csv_files import read_csv_table
from qualm.sources.io import write_csv
from qualm.sources.tables import read_deals, read_ruleset


def test_cleaned_rows_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    cleaned = remediate(deals, rules).cleaned
    out = tempfile.mkdtemp(prefix="qualm-csv-")
    write_csv(cleaned, out)
    back = read_csv_table(spark, out, cleaned.schema, na_values=())
    assert rows_of(back.collect()) == rows_of(cleaned.collect())


def test_missing_tokens_and_bad_numbers(spark):
    out = tempfile.mkdtemp(prefix="qualm-csv-")
    # Made-up rows for the test.
    with open(os.path.join(out, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write('name,amount\n" padded ",1.5\nN/A,NA\n"multi\nline",abc\n"",2\n')
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("amount", T.DoubleType())])
    rows = [tuple(r) for r in read_csv_table(spark, out, schema, multi_line=True).collect()]
    assert rows == [(" padded ", 1.5), (None, None), ("multi\nline", None), (None, 2.0)]


def test_compressed_files_read_back(spark):
    out = tempfile.mkdtemp(prefix="qualm-csv-gzip-")
    rows = spark.createDataFrame([(" padded ", 1.5), ("multi\nline", None), ("carriage\rreturn", 2.0)], "name string, amount double")
    write_csv(rows, out, quote_all=True, compression="gzip")
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert parts and all(f.endswith(".csv.gz") for f in parts)
    assert rows_of(read_csv_table(spark, out, rows.schema, multi_line=True).collect()) == rows_of(rows.collect())
