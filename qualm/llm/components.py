"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.io import materialize


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest id reachable from each id in ``links`` (columns a, b): id, component_id.

    Alternates two steps until nothing changes: every id hands the smallest of
    its neighbours to its larger ones, then to its smaller ones. The number of
    passes grows with the logarithm of the longest chain. Each pass is written
    to the shared folder, and the driver sees two sums for each. Ids that
    occur in no link are not returned.
    """

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name
    )
    before = summary(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        small = large.join(least, F.col("a") == F.col("n")).select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        )
        edges = materialize(small.select("e.a", "e.b").where("a <> b").distinct(), name)
        after = summary(edges)
        if after == before:
            break
        before = after
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return ends.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
