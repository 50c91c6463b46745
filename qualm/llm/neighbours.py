"""Nearest vectors by inner product, found by cross-polytope hashing.

A hash rotates a unit vector pseudo-randomly (sign flips and fast Hadamard
transforms, three times) and names the signed axis nearest to it. A bucket is
named by one hash or several, the last of which may use few axes only, so that
the number of buckets grows with the number of vectors. Every vector is filed
in one bucket of each table. A query visits the buckets of its nearest axes,
in order of distance, and all vectors there are compared with it exactly.

How many buckets a query visits is measured, not guessed: for a bounded sample
of queries the true neighbours are found among all vectors, and the visits are
set so that the wanted share of them is met. Data without any structure then
need many visits, in the extreme all buckets, which is a full search.

Vectors of different lengths (norms) are lifted to one more dimension, which
makes the largest inner product the nearest direction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.io import materialize

#: Independent tables, and vectors that a bucket holds on average.
TABLES = 8
BUCKET_ROWS = 512
#: Queries on which the visits are measured, and the most buckets a query visits in a table.
SAMPLE_QUERIES = 256
MOST_VISITS = 1024
#: Vectors and queries of a bucket that are compared in one task at most, and the numbers a task holds on
#: average. A task sends on the best finds of all its buckets together, so large tasks send less.
BLOCK = 4096
TASK_NUMBERS = 1 << 22


def _axes(rows: int, size: int) -> list[int]:
    """Axes of each hash that names a bucket; twice their product is about ``rows / BUCKET_ROWS`` buckets."""
    left, axes = max(2.0, rows / BUCKET_ROWS), []
    while left > 1.5 and len(axes) < 8:
        axes.append(min(size, 2 ** max(0, round(math.log2(left / 2)))))
        left /= 2 * axes[-1]
    return axes


def _rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and Walsh-Hadamard transforms."""
    for flip in signs:
        x = x * flip
        step = 1
        while step < x.shape[1]:
            x = x.reshape(len(x), -1, 2, step)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), -1)
            step *= 2
        x = x / math.sqrt(x.shape[1])
    return x


class Hashes:
    """The tables of one index: which bucket a vector is filed in, and which ones a query visits."""

    def __init__(self, size: int, rows: int, longest: float, lifted: bool):
        self.longest, self.lifted = longest, lifted
        self.width = 1 << max(0, (size + lifted - 1).bit_length())
        self.axes = _axes(rows, self.width)
        rng = np.random.default_rng([size, len(self.axes)])
        self.signs = rng.choice([-1.0, 1.0], (TABLES, len(self.axes), 3, self.width))
        self.buckets = math.prod(2 * a for a in self.axes)

    def _turned(self, x: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each hash of a table, how near the vectors are to each signed axis."""
        for signs, axes in zip(self.signs[table], self.axes):
            y = _rotated(x, signs)[:, :axes]
            yield np.concatenate([y, -y], axis=1)

    def _unit(self, x: np.ndarray, query: bool) -> np.ndarray:
        out = np.zeros((len(x), self.width))
        if self.lifted and not query:
            out[:, : x.shape[1]] = x / self.longest
            out[:, x.shape[1]] = np.sqrt(np.maximum(0, 1 - (out**2).sum(axis=1)))
        else:
            largest = np.abs(x).max(axis=1, keepdims=True)
            out[:, : x.shape[1]] = x / largest / np.linalg.norm(x / largest, axis=1, keepdims=True)
        return out

    def filed(self, x: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        x = self._unit(x, query=False)
        found = [reduce(lambda code, y: code * y.shape[1] + y.argmax(axis=1), self._turned(x, t), np.zeros(len(x), np.int64)) for t in range(TABLES)]
        return np.stack(found, axis=1).astype(np.int64)

    def visited(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest buckets of each query in each table, nearest first."""
        x, out = self._unit(x, query=True), []
        for table in range(TABLES):
            codes, far = np.zeros((len(x), 1), np.int64), np.zeros((len(x), 1))
            for y in self._turned(x, table):
                loss = (y.max(axis=1, keepdims=True) - y) ** 2
                near = np.argsort(loss, axis=1, kind="stable")[:, :visits]
                far = (far[:, :, None] + np.take_along_axis(loss, near, 1)[:, None, :]).reshape(len(x), -1)
                codes = (codes[:, :, None] * y.shape[1] + near[:, None, :]).reshape(len(x), -1)
                best = np.argsort(far, axis=1, kind="stable")[:, :visits]
                far, codes = np.take_along_axis(far, best, 1), np.take_along_axis(codes, best, 1)
            out.append(codes)
        return np.stack(out, axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` largest scores of each row, ties to the smaller id."""
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        row, col = np.nonzero(scores >= least)
    else:
        row, col = (a.ravel() for a in np.indices(scores.shape))
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], col[keep]


def _trimmed(found: list[tuple[np.ndarray, ...]], k: int) -> list[tuple[np.ndarray, ...]]:
    """Of (query, near, score, ...) parts the ``k`` best of each query, as one part; a pair that occurs again counts once."""
    if not found:
        return []
    columns = [np.concatenate(c) for c in zip(*found)]
    order = np.lexsort((columns[1], columns[0]))
    query, near = columns[0][order], columns[1][order]
    order = order[np.append(True, (np.diff(query) != 0) | (np.diff(near) != 0))[: len(order)]]
    order = order[np.lexsort((columns[1][order], -columns[2][order], columns[0][order]))]
    query = columns[0][order]
    order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return [tuple(c[order] for c in columns)]


def _top(pairs: DataFrame, k: int) -> DataFrame:
    return pairs.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "near"))).where(F.col("place") <= k)


def _sound(vector: Column, vec_id: Column) -> Column:
    value = vector.cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0) & vec_id.isNotNull(), F.lit(False))


def _keyed(vectors: DataFrame) -> DataFrame:
    """Vectors that take part, with a 128-bit key that equal vectors share."""
    rows = vectors.where(_sound(F.col("embedding"), F.col("vec_id"))).select("vec_id", "embedding")
    return rows.withColumn("key", F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Both hold ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the inner product in double precision;
    ties go to the smaller vec_id. A row never finds its own id. Vectors that
    are null, zero or hold null or non-finite components, and rows without an
    id, take no part; vectors of another number of components are not
    compared. A repeated row counts once, as query and as candidate. With k or
    fewer candidates, a query finds all that it meets.

    Equal vectors are searched and compared once: of each group only the
    smallest k + 1 ids can be among anyone's nearest.
    """
    of_group = Window.partitionBy("key").orderBy("vec_id")
    members = (
        _keyed(vectors).withColumn("place", F.dense_rank().over(of_group)).where(F.col("place") <= k + 1)
        .groupBy("key", "vec_id").agg(F.first("embedding").alias("embedding"))
    )
    members = materialize(members.withColumn("near", F.min("vec_id").over(Window.partitionBy("key"))), "vector-members")
    groups = members.where("vec_id = near").select("near", "embedding")
    asked = materialize(_keyed(queries).select("vec_id", "embedding", "key"), "queries")
    wanted = materialize(
        asked.groupBy("key").agg(F.min("vec_id").alias("query"), F.first("embedding").alias("embedding")), "distinct-queries"
    )
    norm = F.sqrt(F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x))
    shapes = groups.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.min(norm).alias("low"), F.max(norm).alias("high"))
    found = None
    for size, n, low, high in shapes.collect():  # a row for each number of components
        same = F.size("embedding") == size
        part = _searched(groups.where(same), wanted.where(same), size, Hashes(size, n, high, high > 1.001 * low), k + 1, recall)
        found = part if found is None else found.union(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = materialize(found, "nearest-groups")

    # From groups back to rows: at most k + 1 members of each of k + 1 groups.
    listed = found.join(members.select("near", "vec_id"), "near").select("query", "score", F.col("vec_id").alias("near"))
    lists = _top(listed, k + 1).groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "near", "score"))).alias("found"))
    lists = lists.join(wanted.select("query", F.col("key").alias("group")), "query").select("group", "found")
    others = F.slice(F.filter("found", lambda f: f["near"] != F.col("vec_id")), 1, k)
    return (
        asked.select("vec_id", "key").distinct().join(lists, F.col("key") == F.col("group"))
        .select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("at", "f"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("f.near").alias("vec_id"), F.col("f.score").alias("score"))
    )


def _visits(groups: DataFrame, queries: DataFrame, size: int, hashes: Hashes, k: int, recall: float) -> int:
    """Buckets that a query must visit in each table to meet ``recall`` of its true neighbours; 0 if MOST_VISITS are too few."""
    sample = queries.orderBy(F.xxhash64("query"), "query").limit(SAMPLE_QUERIES).select("query", "embedding").toArrow()
    if not len(sample):
        return 1
    asked, ids = _matrix(sample["embedding"], size), sample["query"].to_numpy()
    most = min(hashes.buckets, MOST_VISITS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, best = hashes.visited(asked, most), []
        for batch in batches:
            x, near = _matrix(batch.column("embedding"), size), batch.column("near").to_numpy()
            scores = asked @ x.T
            row, col = _best(scores, near, k)
            hit = order[row] == hashes.filed(x)[col][:, :, None]
            first = np.where(hit.any(axis=2), hit.argmax(axis=2), most).min(axis=1)
            best = _trimmed([*best, (ids[row], near[col], scores[row, col], first)], k)
        for found in best:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query", "near", "score", "visit"])

    true = _top(groups.mapInArrow(compare, "query long, near long, score double, visit long").where("query <> near"), k - 1)
    visits = np.sort([r["visit"] for r in true.select("visit").collect()])  # SAMPLE_QUERIES * k numbers at most
    needed = int(visits[math.ceil(recall * len(visits)) - 1]) + 1 if len(visits) else 1
    return needed if needed <= most else 0


def _searched(groups: DataFrame, queries: DataFrame, size: int, hashes: Hashes, k: int, recall: float) -> DataFrame:
    """The ``k`` nearest groups of each distinct query: query, near, score."""
    while not (visits := _visits(groups, queries, size, hashes, k, recall)):
        hashes.axes = hashes.axes[:-1]  # fewer, larger buckets
        hashes.buckets = math.prod(2 * a for a in hashes.axes)

    def file(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("embedding"), size)
            codes = hashes.filed(x)[:, :, None] if name == "near" else hashes.visited(x, visits)
            own = np.repeat(np.arange(len(x)), codes.shape[2])
            for t in range(TABLES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), t, np.int32)), pa.array(codes[:, t].ravel()), batch.column(name).take(pa.array(own))], names=["t", "bucket", "id"]
                )

    def cells(rows: DataFrame, name: str) -> DataFrame:
        return materialize(rows.select(name, "embedding").mapInArrow(lambda b: file(b, name), "t int, bucket long, id long"), f"buckets-{name}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in ("t", "bucket", "low", "high", "asks")])
        ids, asks, x = rows["id"].to_numpy(), rows["asks"].to_numpy(zero_copy_only=False), _matrix(rows["embedding"], size)
        new = np.zeros(len(ids), bool)
        for c in ("t", "bucket", "low", "high"):
            new[1:] |= np.diff(rows[c].to_numpy()) != 0
        starts = np.append(np.flatnonzero(np.append(True, new[1:])), len(ids))
        found = []
        for low, high in zip(starts, starts[1:]):
            mid = low + int(np.searchsorted(asks[low:high], True))
            for a in range(mid, high, 512):
                if mid > low:
                    scores = x[a : min(a + 512, high)] @ x[low:mid].T
                    row, col = _best(scores, ids[low:mid], k)
                    found.append((ids[a + row], ids[low + col], scores[row, col]))
        for part in _trimmed(found, k):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in part], names=["query", "near", "score"])

    # Large buckets are cut: each block of their vectors meets each block of their queries.
    filed, visited = cells(groups, "near"), cells(queries, "query")
    counts = filed.groupBy("t", "bucket").agg(F.count(F.lit(1)).alias("n")).join(
        visited.groupBy("t", "bucket").agg(F.count(F.lit(1)).alias("m")), ["t", "bucket"]
    ).select("t", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("lows"), F.ceil(F.col("m") / BLOCK).cast("int").alias("highs"), "n", "m")
    counts = materialize(counts, "bucket-blocks")
    copied = counts.agg(F.coalesce(F.sum(F.col("n") * F.col("highs") + F.col("m") * F.col("lows")), F.lit(0))).first()[0]

    def dealt(rows: DataFrame, vectors: DataFrame, name: str, own: str, other: str, asks: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int")
        return (
            rows.join(counts, ["t", "bucket"])
            .select("t", "bucket", "id", block.alias(own), F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))
            .join(vectors.select(F.col(name).alias("id"), "embedding"), "id")
            .select("t", "bucket", "low", "high", F.lit(asks).alias("asks"), "id", "embedding")
        )

    both = dealt(filed, groups, "near", "low", "high", False).union(dealt(visited, queries, "query", "high", "low", True))
    task = F.pmod(F.xxhash64("t", "bucket", "low", "high"), F.lit(math.ceil(copied * size / TASK_NUMBERS) + 1))
    pairs = both.groupBy(task).applyInArrow(compare, "query long, near long, score double")
    return _top(pairs.groupBy("query", "near").agg(F.max("score").alias("score")), k).select("query", "near", "score")
