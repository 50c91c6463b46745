"""Consecutive numbers within groups, also when one group holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group is numbered in.
PARTS = 256


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, in an order that spreads over the cluster.

    Each group is cut into ``parts`` by a hash of ``order``; every part is
    numbered by itself and starts where the parts before it end. Rows that
    agree in ``order`` get different numbers all the same. ``rows`` must give
    the same rows whenever it is read.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_part", "_place", "_group", "_of", "_start")
    )
