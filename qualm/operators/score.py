"""Record and table quality scores.

Record scores are a map-only projection (no shuffle). Table scores come from
the one-pass aggregate of :mod:`qualm.operators.checks`; grouped scorecards
reuse it with a grouping key, so "per owner", "per month" and "per load day"
cost one aggregate each rather than one job per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import email_well_formed, iso_date, r1
from ..ruleset import RuleSet
from .checks import (
    composite,
    dimension_columns,
    in_domain,
    not_missing,
    quality_counts,
    uniqueness_counts,
    uniqueness_pct,
)

SCORE_COLUMNS = ("completeness", "consistency", "accuracy", "quality_score")


def _share(flags: list[Column]) -> Column:
    """Percentage of true flags: (passed / checks) * 100."""
    passed = reduce(lambda a, b: a + b, [f.cast("int") for f in flags])
    return passed / float(len(flags)) * 100.0


def record_score_columns(df: DataFrame, rules: RuleSet) -> dict[str, Column]:
    """The four per-record score expressions.

    completeness: share of completeness fields that are not null (NaN is null,
    blank text counts as present). consistency: share of the record
    consistency fields whose stripped value is allowed (null fails).
    accuracy: share of the e-mail check (null or '' passes) and the date-order
    check (missing or unparseable dates pass). Each is 100 with no checks.
    """
    cols = df.columns
    fields = [f.name for f in rules.checked_fields(cols)]
    completeness = _share([not_missing(df, f) for f in fields]) if fields else F.lit(100.0)

    cons_fields = [f for f in rules.record_consistency_fields if f in cols]
    consistency = (
        _share([F.coalesce(in_domain(rules, f), F.lit(False)) for f in cons_fields])
        if cons_fields
        else F.lit(100.0)
    )

    checks = []
    em = rules.email_col
    if em in cols:
        e = F.col(em)
        checks.append(e.isNull() | (e == "") | F.coalesce(email_well_formed(e), F.lit(False)))
    ds, dr = rules.date_sourced_col, rules.date_reviewed_col
    if ds in cols and dr in cols:
        checks.append(F.coalesce(iso_date(dr) >= iso_date(ds), F.lit(True)))
    accuracy = _share(checks) if checks else F.lit(100.0)

    return {
        "completeness": completeness,
        "consistency": consistency,
        "accuracy": accuracy,
    }


def with_record_scores(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Append completeness, consistency, accuracy and quality_score to every row."""
    parts = record_score_columns(df, rules)
    scored = df.withColumns(parts)
    return scored.withColumn(
        "quality_score",
        r1(F.col("completeness") * 0.40 + F.col("consistency") * 0.30 + F.col("accuracy") * 0.30),
    )


def record_scores(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Per record: row identity and the four scores."""
    return with_record_scores(df, rules).select(rules.order_by, *SCORE_COLUMNS)


def dimension_scores(df: DataFrame, rules: RuleSet) -> DataFrame:
    """One row: table completeness, consistency and accuracy."""
    counts = quality_counts(df, rules)
    dims = dimension_columns(counts, rules, df.columns)
    return counts.select(*[dims[d].alias(d) for d in ("completeness", "consistency", "accuracy")])


def _join_groups(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join two per-group aggregates on their group columns, nulls matching.

    Both sides hold one row per group; with no groups both are single-row
    global aggregates, so their product is one row.
    """
    if not by:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(b).alias(f"_r_{b}") for b in by], *[c for c in right.columns if c not in by])
    cond = reduce(lambda a, b: a & b, [left[b].eqNullSafe(renamed[f"_r_{b}"]) for b in by])
    return left.join(renamed, cond, "inner").drop(*[f"_r_{b}" for b in by])


def grouped_scorecard(df: DataFrame, rules: RuleSet, by: Sequence[str] = ()) -> DataFrame:
    """Scorecard per group: total_records and the five scorecard values.

    Each group is scored on its own rows; uniqueness counts repeated keys
    within the group.
    """
    by = list(by)
    counts = quality_counts(df, rules, by)
    dims = dimension_columns(counts, rules, df.columns)
    scored = counts.select(
        *by,
        F.col("total").alias("total_records"),
        dims["completeness"].alias("completeness"),
        dims["consistency"].alias("consistency"),
        dims["accuracy"].alias("accuracy"),
    )
    uniq = uniqueness_counts(df, rules, by)
    joined = _join_groups(scored, uniq, by)
    u = uniqueness_pct(F.col("u_total"), F.col("u_dup"))
    return joined.select(
        *by,
        "total_records",
        composite(F.col("completeness"), F.col("consistency"), F.col("accuracy"), u).alias("composite_score"),
        "completeness",
        "consistency",
        "accuracy",
        u.alias("uniqueness"),
    )


def scored_counts(counts: DataFrame, rules: RuleSet, columns: list[str]) -> DataFrame:
    """``counts`` (those of ``quality_counts``, and ``u_dup``) with total_records and the five scorecard values."""
    dims = dimension_columns(counts, rules, columns)
    unique = uniqueness_pct(F.col("total"), F.col("u_dup"))
    return counts.select(
        "*",
        F.col("total").alias("total_records"),
        composite(dims["completeness"], dims["consistency"], dims["accuracy"], unique).alias("composite_score"),
        *[dims[d].alias(d) for d in ("completeness", "consistency", "accuracy")],
        unique.alias("uniqueness"),
    )


def scorecard(df: DataFrame, rules: RuleSet) -> DataFrame:
    """One row: composite_score and the four dimension scores."""
    return grouped_scorecard(df, rules).select(
        "composite_score", "completeness", "consistency", "accuracy", "uniqueness"
    )


def score_summary(scores: DataFrame, col: str = "quality_score") -> DataFrame:
    """Mean, exact median, min and max of a score column (nulls ignored).

    The exact median keeps a value-to-count map per task; scores have at most
    a thousand distinct values (one decimal in 0..100), so it stays small.
    """
    s = F.col(col)
    return scores.agg(
        F.avg(s).alias("mean_score"),
        F.median(s).cast("double").alias("median_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
    )


# Quality bands: label, inclusive lower bound, exclusive upper bound.
SCORE_BANDS = (
    ("< 50", None, 50.0),
    ("50-75", 50.0, 75.0),
    ("75-90", 75.0, 90.0),
    ("90+", 90.0, None),
)


def score_bands(scores: DataFrame, col: str = "quality_score") -> DataFrame:
    """Records per quality band; every band is listed, empty ones with 0."""
    s = F.col(col)
    aggs = []
    for i, (_, lo, hi) in enumerate(SCORE_BANDS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (s >= lo)
        if hi is not None:
            cond = cond & (s < hi)
        aggs.append(F.count_if(s.isNotNull() & cond).alias(f"b{i}"))
    counts = scores.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias("band"),
                    F.lit(lo).cast("double").alias("lower_bound"),
                    F.lit(hi).cast("double").alias("upper_bound"),
                    F.col(f"b{i}").alias("records"),
                )
                for i, (label, lo, hi) in enumerate(SCORE_BANDS)
            ]
        )
    )
    return counts.select(rows)


QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def score_quantiles(
    scores: DataFrame, col: str = "quality_score", quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch) with rank error about 1/accuracy."""
    q = scores.agg(F.percentile_approx(F.col(col), list(quantiles), accuracy).alias("v"))
    return q.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"),
                F.coalesce(F.col("v"), F.array(*[F.lit(None).cast("double")] * len(quantiles))).alias("value"),
            )
        )
    ).select(F.col("quantile").cast("double"), F.col("value").cast("double"))


def score_histogram(phases: DataFrame, bins: int = 20, col: str = "quality_score") -> DataFrame:
    """Equal-width histogram per phase over that phase's own score range.

    ``phases`` has a ``phase`` column and a score column. Bin i covers
    [lower, upper); the last bin also holds the maximum. A phase whose scores
    are all equal is widened by 0.5 on each side. Every bin is listed.

    Rows are first reduced to (phase, score, count): record quality scores
    carry one decimal, so this holds at most about a thousand rows per phase
    and everything after it works on that small table. Both uses of it share
    one shuffle.
    """
    s = F.col(col)
    dist = phases.where(s.isNotNull()).groupBy("phase", s.alias("_s")).agg(F.count(F.lit(1)).alias("_c"))
    stats = dist.groupBy("phase").agg(
        F.min("_s").alias("_lo"),
        F.max("_s").alias("_hi"),
        (F.sum(F.col("_s") * F.col("_c")) / F.sum("_c")).alias("mean_score"),
    )
    stats = stats.select(
        "phase",
        "mean_score",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / float(bins)

    def lower(i: Column) -> Column:
        return F.col("_lo") + (i - 1) * (F.col("_hi") - F.col("_lo")) / float(bins)

    def upper(i: Column) -> Column:
        return F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / float(bins)

    v = F.col("_s")
    guess = F.least(F.greatest(F.floor((v - F.col("_lo")) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    located = dist.join(stats, "phase").select("phase", "_s", "_c", guess.alias("_g"), "_lo", "_hi")
    # Snap the estimate to the exact [lower, upper) definition of each bin.
    g = F.col("_g")
    fixed = (
        F.when((g > 1) & (v < lower(g)), g - 1)
        .when((g < bins) & (v >= upper(g)), g + 1)
        .otherwise(g)
    )
    counts = located.select("phase", fixed.alias("bin"), "_c").groupBy("phase", "bin").agg(
        F.sum("_c").alias("records")
    )

    grid = stats.select("phase", "mean_score", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    b = F.col("bin")
    out = grid.join(counts, ["phase", "bin"], "left")
    return out.select(
        "phase",
        b.cast("int").alias("bin"),
        lower(b).alias("lower"),
        upper(b).alias("upper"),
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        "mean_score",
    )
