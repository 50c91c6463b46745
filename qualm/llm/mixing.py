"""Interleaving of sources to target weights, by Pfair scheduling.

Each source's rows form blocks. A source of weight w out of W may start its
i-th block at slot floor(i W / w) and must have it placed by slot
ceil((i + 1) W / w). Taking the released block with the earliest deadline
keeps every source less than one block from its target share at any point.

Weights hold exactly, however many blocks there are. When a source is used up,
the others share its slots by their weights. No row is dropped or repeated.

Rows of a null source form a source of their own. Rows with equal or null ids
are placed one after another in no promised order.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranks import numbered

#: Rows in a block, and blocks that are scheduled at most: beyond these, blocks hold more rows.
BLOCK_ROWS = 32
MOST_BLOCKS = 1 << 18


def schedule(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> list[tuple]:
    """Where blocks go: (source, first block, end block, their slots), for each stretch with the same sources left."""
    left = {s: n for s, n in blocks.items() if n}
    done, slot, rows = dict.fromkeys(left, 0), 0, []
    exact = {s: Fraction(weights[s]) for s in left}
    finest = math.lcm(*(w.denominator for w in exact.values())) if left else 1
    share = {s: int(w * finest) for s, w in exact.items()}
    while left:
        names, start = list(left), slot
        total, own = sum(share[s] for s in names), [[] for _ in names]
        waiting, ready = [(0, i) for i in range(len(names))], []
        while True:
            while waiting and waiting[0][0] <= slot - start:
                _, i = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(len(own[i]) + 1) * total // share[names[i]]), i))
            _, i = heapq.heappop(ready)
            own[i].append(slot)
            slot += 1
            if len(own[i]) == left[names[i]]:
                break
            heapq.heappush(waiting, (len(own[i]) * total // share[names[i]], i))
        for s, slots in zip(names, own):
            if slots:
                rows.append((s, done[s], done[s] + len(slots), slots))
            done[s] += len(slots)
            left[s] -= len(slots)
        left = {s: n for s, n in left.items() if n}
    return rows


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with ``block`` (number within the source) and ``position`` (place in the mixture).

    ``weights`` gives each source's share; by default it is the square root of
    its number of rows, which lifts small sources. Positions are unique and
    ascending, with gaps after blocks that are not full. Columns that ``docs``
    has under these two names are replaced.
    """
    docs = docs.drop("block", "position")
    counts = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = weights or {s: n**0.5 for s, n in counts.items()}
    block_rows = max(block_rows, -(-sum(counts.values()) // MOST_BLOCKS))
    rows = schedule({s: -(-n // block_rows) for s, n in counts.items()}, weights)
    plan = docs.sparkSession.createDataFrame(rows, "_source string, _first long, _end long, _slots array<long>")
    placed = numbered(docs.select(F.struct(*docs.columns).alias("doc"), "source", "doc_id"), "source", ["doc_id"], "_number")
    block = F.floor(F.col("_number") / block_rows)
    slot = F.get("_slots", (block - F.col("_first")).cast("int"))
    return placed.join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")) & (block >= F.col("_first")) & (block < F.col("_end"))
    ).select("doc.*", block.alias("block"), (slot * block_rows + F.col("_number") % block_rows).alias("position"))
