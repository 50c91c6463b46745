"""Which columns nearly determine others, to propose rules across fields."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far each of the ``columns`` determines each other one.

    One row per ordered pair: determinant, dependent, records (neither is
    null), violations (records without the most frequent dependent value for
    their determinant), strength (share of the others) and baseline (share of
    the dependent's most frequent value overall; strength is never below it).
    Both shares are null without records.

    Rows are counted once per pair of values, for both directions; the counts
    are combined before the shuffle.
    """
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in combinations(columns, 2)]
    cells = df.select(F.inline(F.array(*pairs))).where("x is not null and y is not null")
    counts = cells.groupBy("a", "b", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    both_ways = F.inline(F.array(
        F.struct(F.col("a").alias("determinant"), F.col("b").alias("dependent"), F.col("x").alias("value")),
        F.struct(F.col("b").alias("determinant"), F.col("a").alias("dependent"), F.col("y").alias("value")),
    ))
    values = counts.select("n", both_ways).groupBy("determinant", "dependent", "value").agg(F.sum("n").alias("n"), F.max("n").alias("conform"))
    found = values.groupBy("determinant", "dependent").agg(
        F.sum("n").alias("records"), F.sum("conform").alias("conform"), F.max("n").alias("most"))
    # The most frequent value of a column is found where it is the determinant.
    totals = found.select("determinant", "dependent", "records", F.inline(F.array(
        F.struct(F.col("determinant").alias("of"), F.col("dependent").alias("on"), "conform", F.lit(None).cast("long").alias("most")),
        F.struct(F.col("dependent").alias("of"), F.col("determinant").alias("on"), F.lit(None).cast("long").alias("conform"), "most"),
    )))
    listed = [(a, b) for a in columns for b in columns if a != b]
    grid = df.sparkSession.createDataFrame(listed, "of string, on string").select(
        "of", "on", *[F.lit(0).cast("long").alias(c) for c in ("records", "conform", "most")])
    rows = totals.select("of", "on", "records", "conform", "most").unionByName(grid)
    rows = rows.groupBy("of", "on").agg(*[F.max(c).alias(c) for c in ("records", "conform", "most")])
    share = {name: F.when(F.col("records") > 0, F.col(c) / F.col("records")).alias(name) for name, c in (("strength", "conform"), ("baseline", "most"))}
    return rows.select(F.col("of").alias("determinant"), F.col("on").alias("dependent"), "records",
                       (F.col("records") - F.col("conform")).alias("violations"), share["strength"], share["baseline"])
