"""The jobs write the files they promise, and the files hold the query results."""

from __future__ import annotations

import json
import os
import tempfile

from conftest import rows_of
from qualm.operators import remediate, score
from qualm.plans import jobs
from qualm.sources.tables import read_deals, read_ruleset


def _setup(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return read_deals(spark, folder), read_ruleset(spark, folder)


def test_remediate_job_writes_cleaned_csv_and_log(spark, data_root):
    deals, rules = _setup(spark, data_root)
    out = tempfile.mkdtemp(prefix="qualm-remediate-job-")
    cleaned = jobs.remediate_deals(spark, deals, rules, out)
    assert rows_of(cleaned.collect()) == rows_of(remediate.remediate(deals, rules).cleaned.collect())
    csv = spark.read.option("header", True).csv(os.path.join(out, "cleaned_csv"))
    dates = [r[0] for r in csv.select("date_sourced").where("date_sourced IS NOT NULL").collect()]
    assert dates and all(len(d) == 10 and d[4] == "-" and d[7] == "-" for d in dates)
    log = spark.read.json(os.path.join(out, "remediation_log"))
    expected = remediate.remediation_log(deals, rules)
    assert rows_of(log.select(*expected.columns).collect()) == rows_of(expected.collect())
