"""Reports and comparison tables agree with the queries they summarise."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from qualm.operators import score
from qualm.plans import jobs
from qualm.sources.tables import read_deals, read_ruleset


def test_histogram_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    scored = score.with_record_scores(deals, rules).select(F.lit("before").alias("phase"), "quality_score")
    hist = {r["bin"]: r for r in score.score_histogram(scored).collect()}
    s = pd.Series([r[0] for r in scored.select("quality_score").collect()])
    lo, hi = s.min(), s.max()
    for i in range(1, 21):
        lower, upper = lo + (i - 1) * (hi - lo) / 20, lo + i * (hi - lo) / 20
        expected = ((s >= lower) & ((s < upper) | ((i == 20) & (s <= hi)))).sum()
        assert hist[i]["records"] == expected, i
    assert sum(r["records"] for r in hist.values()) == len(s)


def test_dashboard_job_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    deals, rules = read_deals(spark, folder), read_ruleset(spark, folder)
    out = tempfile.mkdtemp(prefix="qualm-dashboard-test-")
    comparison = {r["metric"]: r for r in jobs.quality_dashboard_tables(spark, deals, rules, out).collect()}
    before = score.scorecard(deals, rules).first()
    assert comparison["Composite"]["before"] == before["composite_score"]
    ranking = spark.read.parquet(f"{out}/tables/completeness_ranking").orderBy("rank").collect()
    pcts = [r["completeness_pct"] for r in ranking]
    assert pcts == sorted(pcts)
    impact = spark.read.parquet(f"{out}/tables/remediation_impact").first()
    assert impact["records_before"] - impact["records_after"] == impact["duplicates_removed"]
