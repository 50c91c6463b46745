"""Equi-joins that stay balanced when a few keys hold a large share of rows.

A placeholder company, a default date or a group of copies can put a third of
a table on one key. In a plain shuffle join every row of that key lands in
one task. ``hot_key_join`` splits such keys out:

1. Count the large side per key (a partial aggregate, so hot keys are
   reduced before the shuffle) and keep the keys with at least ``hot_rows``
   rows. There are at most ``rows / hot_rows`` of them, which bounds the size
   of what is broadcast.
2. Rows of hot keys take their partner rows from a broadcast copy of the
   small side restricted to the hot keys (map-side, no shuffle of hot rows
   toward one task).
3. All rows then pass one ordinary shuffle join for the cold keys; hot rows
   carry a salt in the join key (a hash of the row and its input partition),
   which spreads them over all tasks and matches nothing.

The small side is expected to hold few rows per key (per-key statistics, a
dimension table keyed by the join key).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with at least this many rows on the large side are treated as hot.
HOT_KEY_ROWS = 1_000_000


def _match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], null_safe: frozenset[str]):
    conds = [
        left[a].eqNullSafe(right[b]) if a in null_safe else left[a] == right[b]
        for a, b in pairs
    ]
    return reduce(lambda x, y: x & y, conds)


def hot_key_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
    hot_rows: int = HOT_KEY_ROWS,
    big_key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join of ``big`` to ``small`` on ``keys`` (same names on both sides).

    Columns of ``small`` other than the keys are appended to ``big``'s.
    ``null_safe`` keys match null to null. ``big_key_counts`` may pass an
    existing (keys..., n) count of ``big`` to save an aggregate.
    """
    keys = list(keys)
    ns = frozenset(null_safe)
    payload = [c for c in small.columns if c not in keys]
    counts = big_key_counts if big_key_counts is not None else big.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    hot = counts.where(F.col("n") >= hot_rows).select(*[F.col(k).alias(f"_h_{k}") for k in keys])
    hot_small = small.join(hot, _match(small, hot, [(k, f"_h_{k}") for k in keys], ns), "left_semi")

    # 1) mark hot rows (broadcast of at most rows / hot_rows keys)
    flags = hot.withColumn("_hot", F.lit(True))
    marked = big.join(F.broadcast(flags), _match(big, flags, [(k, f"_h_{k}") for k in keys], ns), "left").drop(
        *[f"_h_{k}" for k in keys]
    )
    # The salt is a hash of the input partition index and the row itself: the
    # same on every retry of a task, and different for copies of one row that
    # sit in different input partitions.
    salt = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in big.columns])
    # Cold rows and the small side carry a hash of the key, which the optimizer
    # cannot fold away as it would a constant.
    salted = marked.withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.xxhash64(*[F.col(k) for k in keys])))

    # 2) cold keys: shuffle join; hot rows carry a salt and match nothing
    cold = small.select(*[F.col(k).alias(f"_c_{k}") for k in keys], *[F.col(c).alias(f"_c_{c}") for c in payload],
                        F.xxhash64(*[F.col(k).cast(big.schema[k].dataType) for k in keys]).alias("_c_salt"))
    cold_pairs = [(k, f"_c_{k}") for k in keys] + [("_salt", "_c_salt")]
    joined = salted.join(cold, _match(salted, cold, cold_pairs, ns), "left")

    # 3) hot keys: partner rows from the broadcast copy
    hot_side = hot_small.select(*[F.col(k).alias(f"_b_{k}") for k in keys],
                                *[F.col(c).alias(f"_b_{c}") for c in payload], F.lit(True).alias("_b_hit"))
    both = joined.join(F.broadcast(hot_side), _match(joined, hot_side, [(k, f"_b_{k}") for k in keys], ns)
                       & F.col("_hot"), "left")

    # _c_salt is never null on the small side: non-null exactly when the cold join matched.
    matched = F.col("_c_salt").isNotNull() | F.coalesce(F.col("_b_hit"), F.lit(False))
    out = both.where(matched)
    return out.select(
        *[F.col(c) for c in big.columns],
        *[F.coalesce(F.col(f"_c_{c}"), F.col(f"_b_{c}")).alias(c) for c in payload],
    )
