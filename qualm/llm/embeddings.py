"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one. A hash is a random projection, shifted and
cut into steps of one width; several of them name a bucket, and each table has
its own. Vectors that share a bucket in any table are compared exactly, in
double precision. The number of hashes for a bucket grows with the logarithm
of the number of vectors, and the number of tables follows from it and the
wanted recall at the threshold itself; closer pairs are found more surely.

Buckets are compared in blocks of bounded size. Equal vectors are compared
once and counted with their number. Null, zero and non-finite vectors, and
vectors that hold nulls, link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.io import materialize
from .components import components

#: Step width of a hash; distances here are at most 2.
WIDTH = 2.0
#: Vectors that a task compares with one another at a time.
BLOCK = 2048
#: Rows of small buckets that are compared in one call.
TASK_ROWS = 8192


def _agree(distance: float) -> float:
    """Probability that two vectors at this distance fall into one step."""
    x = WIDTH / distance
    return math.erf(x / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Hashes in a bucket's name and number of tables."""
    near, far = _agree(math.sqrt(2 - 2 * threshold)), _agree(math.sqrt(2))
    hashes = max(4, round(math.log(max(rows, 2) / 64) / -math.log(far)))
    return hashes, math.ceil(math.log(1 - recall) / math.log(1 - near**hashes))


def _buckets(unit: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """The bucket of each vector in each table."""
    rng = np.random.default_rng([unit.shape[1], hashes, tables])
    cells = np.floor((unit @ rng.normal(size=(unit.shape[1], hashes * tables))) / WIDTH + rng.random(hashes * tables))
    out = np.zeros((len(unit), tables), np.int64)
    for i in range(hashes):
        out = (out ^ cells[:, i::hashes].astype(np.int64)) * np.int64(-7046029254386353131)
        out ^= (out >> np.int64(32)) & np.int64(0xFFFFFFFF)
    return out


def _unit(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _close(unit: np.ndarray, starts: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows x < y in one group, with a cosine of at least ``threshold``; groups begin at ``starts``."""
    ends = np.append(starts[1:], len(unit))
    for low, high in zip(starts, ends):
        for i in range(low, high if high - low > 32 else low, 256):
            x, y = np.nonzero(unit[i : min(i + 256, high)] @ unit[i:high].T >= threshold)
            yield i + x[x < y], i + y[x < y]
    end = np.repeat(np.where(ends - starts > 32, 0, ends), ends - starts)
    for step in range(1, 32):
        x = np.flatnonzero(np.arange(len(unit)) + step < end)
        if not len(x):
            break
        x = x[np.einsum("ij,ij->i", unit[x], unit[x + step]) >= threshold]
        yield x, x + step


def near_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.995) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Two vectors are linked if their cosine is at least ``threshold``; lengths
    may differ, and only vectors of one length are compared. ``kept`` marks
    the smallest vec_id of each component.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", value.alias("embedding"), F.coalesce(sound & F.col("vec_id").isNotNull(), F.lit(False)).alias("sound"))
    rows = rows.withColumn("key", F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    rows = materialize(rows, "vectors")
    # Equal vectors: one stands for all, with their number.
    groups = rows.where("sound").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )
    groups = materialize(groups.withColumn("size", F.size("embedding")), "distinct-vectors")
    found = None
    for size, n in [(r["size"], r["n"]) for r in groups.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()]:
        part = _linked(groups.where(F.col("size") == size), size, n, threshold, *plan(n, threshold, recall))
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    found = materialize(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    joined = components(found.select(F.col("id").alias("a"), F.col("least_id").alias("b")), "vector-components")
    classes = (
        groups.select("key", "first_id", "copies")
        .join(links, F.col("first_id") == links["id"], "left").drop("id")
        .join(joined, F.col("first_id") == joined["id"], "left").drop("id")
        .select(F.col("key").alias("class"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n"),
                F.coalesce("component_id", "first_id").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(classes, F.col("sound") & (F.col("key") == F.col("class")), "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _linked(groups: DataFrame, size: int, rows: int, threshold: float, hashes: int, tables: int) -> DataFrame:
    """Links of distinct vectors, in parts: id, n_links (copies counted), least_id (smallest id it hangs together with)."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = _buckets(_unit(batch.column("embedding"), size), hashes, tables)
            for t in range(tables):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), t, np.int32)), pa.array(buckets[:, t]), batch.column("first_id")], names=["t", "bucket", "id"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in ("t", "bucket", "low", "high")])
        ids, copies, t, block = (rows[c].to_numpy() for c in ("id", "copies", "t", "block"))
        unit = _unit(rows["embedding"], size)
        own = _buckets(unit, hashes, tables)
        new = np.zeros(len(ids), bool)
        for c in ("t", "bucket", "low", "high"):
            new[1:] |= np.diff(rows[c].to_numpy()) != 0
        across = rows["low"].to_numpy() != rows["high"].to_numpy()
        count, least, found = np.zeros(len(ids), np.int64), ids.copy(), []
        for x, y in _close(unit, np.flatnonzero(np.append(True, new[1:])), threshold):
            use = ~across[x] | (block[x] != block[y])
            use &= ~((own[x] == own[y]) & (np.arange(tables) < t[x][:, None])).any(axis=1)  # counted in the first table where they meet
            found.append((x[use], y[use]))
        x, y = (np.concatenate(p) for p in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
        np.add.at(count, x, copies[y])
        np.add.at(count, y, copies[x])
        while len(x):
            low = least.copy()
            np.minimum.at(low, x, least[y])
            np.minimum.at(low, y, low[x])
            if (low == least).all():
                break
            least = low
        use = count > 0
        yield pa.RecordBatch.from_arrays([pa.array(c[use]) for c in (ids, count, least)], names=["id", "n_links", "least_id"])

    named = materialize(groups.select("first_id", "embedding").mapInArrow(name, "t int, bucket long, id long"), "vector-buckets")
    shared = named.groupBy("t", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tasks = math.ceil(rows * tables / TASK_ROWS)
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = (
        named.join(shared, ["t", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1)))
        .select("t", "bucket", "id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return (
        dealt.join(groups.select("first_id", "copies", "embedding"), F.col("id") == F.col("first_id"))
        .groupBy(F.pmod(F.xxhash64("t", "bucket", "low", "high"), F.lit(tasks)))
        .applyInArrow(compare, "id long, n_links long, least_id long")
    )
