"""Documents linked by the Jaccard similarity of their word shingles.

An exact set-similarity join that skips most of the work by relations between
sets:

* Index skipping. Shingles are ordered from rare to frequent. Two similar sets
  share one of their first few shingles, so only those are indexed; a set that
  begins with enough shingles of its own is skipped altogether.
* Answer skipping. Sets that share an indexed shingle, directly or through
  others, form a candidate group. Within it, one set is compared with all.
  A highly similar set takes over that answer: by the triangle inequality of
  the Jaccard distance only sets at a fitting distance from the first can
  still link to it, and sets already in its component need no comparison.

Large candidate groups are cut into blocks of bounded size. Sets that stay
outside the group's main component form blocks of their own, which meet every
other block pair by pair: no comparison holds more than two blocks. Equal sets
are compared once.

Null and empty texts have no shingles and link with nothing; a text of fewer
words than a shingle has its whole sequence as one. Rows with a null doc_id
link with nothing. Rows that share a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.io import materialize
from .components import components
from .repeats import held, repeated
from .words import WHITE_SPACE, alphabet, blocks, mixed, shingles, split_words

#: Shingles are ranked by how many of these numbers of documents they reach.
LEVELS = (2, 5, 12, 40, 300)
#: Shingles that one comparison holds in memory, and that a task takes in small groups.
BLOCK_SHINGLES = 1 << 20
TASK_SHINGLES = 1 << 20

_LETTERS = alphabet(WHITE_SPACE, fold_case=True)


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the n + 1 cuts between texts."""
    hashes, counts = shingles(split_words(data, offsets, _LETTERS), size, keep_short=True)
    ends = np.cumsum(counts)
    own = [np.unique(hashes[a:b]) for a, b in zip(ends - counts, ends)]
    return np.concatenate(own) if own else hashes, np.append(0, np.cumsum([len(o) for o in own])).astype(np.int64)


def _indexed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, n, and for those with indexed shingles these, the text, and a signature of the set."""
    bitmaps = repeated(docs, lambda data, offsets: _sets(data, offsets, size)[0], LEVELS)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = bitmaps.value
        for batch in batches:
            prefixes, signatures, sizes = [], [], []
            for _, _, data, offsets in blocks(batch.column("text"), 1 << 23):
                found, cuts = _sets(data, offsets, size)
                rarity = sum(held(level, found).astype(np.int8) for level in levels)
                shared = rarity > 0
                alone = np.append(0, np.cumsum(~shared))
                for a, b in zip(cuts, cuts[1:]):
                    n = int(b - a)
                    room = n + (-percent * n // 100) + 1 - int(alone[b] - alone[a]) if n else 0
                    sizes.append(n)
                    if room <= 0:
                        prefixes.append(None)
                        signatures.append(None)
                        continue
                    own = found[a:b]
                    order = np.argsort(rarity[a:b], kind="stable")
                    prefixes.append(own[order][n - int(shared[a:b].sum()) :][:room].view(np.int64))
                    signatures.append(np.array([own.sum(), mixed(own + np.uint64(n)).sum()]).tobytes())
            text = batch.column("text")
            used = pa.array([p is not None for p in prefixes], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pc.if_else(used, text, pa.scalar(None, text.type)),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n", "prefix", "text", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        index, "doc_id long, n long, prefix array<long>, text string, signature binary"
    )


def _lists(codes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index of sets by their rarest codes: codes and sets in code order, then by set, and where each set's codes begin."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    often = np.bincount(codes)[codes]
    order = np.lexsort((codes, often, owner))
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    use = order[(place < np.repeat(sizes + -percent * sizes // 100 + 1, sizes)) & (often[order] > 1)]
    by_code = use[np.argsort(codes[use], kind="stable")]
    return codes[by_code], owner[by_code], codes[use], np.searchsorted(owner[use], np.arange(len(sizes) + 1))


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Each set that links to another with the smallest id it hangs together with."""
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    listed, holder, own, begin = _lists(codes, sizes, percent)
    mark, open_, out = np.zeros(len(codes) + 1, np.int64), np.ones(len(ids), bool), []
    far = 1 - percent / 100 + 1e-9

    def spread(low: np.ndarray, length: np.ndarray) -> np.ndarray:
        return np.arange(length.sum()) + np.repeat(low - (np.cumsum(length) - length), length)

    def candidates(x: int) -> np.ndarray:
        """Open sets of fitting size that share an indexed code with set x."""
        mine = own[begin[x] : begin[x + 1]]
        low = np.searchsorted(listed, mine)
        seen = np.zeros(len(ids), bool)
        seen[holder[spread(low, np.searchsorted(listed, mine, "right") - low)]] = True
        found = np.flatnonzero(seen & open_)
        return found[100 * np.minimum(sizes[found], sizes[x]) >= percent * np.maximum(sizes[found], sizes[x])]

    def similarity(x: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shingles that set x has in common with each of the others, and in their union."""
        mine = codes[starts[x] : starts[x] + sizes[x]]
        mark[mine] = 1
        length = sizes[others]
        common = np.add.reduceat(mark[codes[spread(starts[others], length)]], np.cumsum(length) - length)
        mark[mine] = 0
        return common, sizes[x] + length - common

    for first in range(len(ids)):
        if not open_[first]:
            continue
        open_[first] = False
        distance, queue = np.full(len(ids), np.nan), [first]
        while queue:
            x = queue.pop()
            others = candidates(x)
            if x != first:  # what the first set's answer rules out needs no comparison
                others = others[~(np.abs(distance[others] - distance[x]) > far)]
            if not len(others):
                continue
            common, union = similarity(x, others)
            if x == first:
                distance[first], distance[others] = 0, 1 - common / union
            near = others[100 * common >= percent * union]
            open_[near] = False
            queue += near.tolist()
            out += [(int(ids[i]), int(ids[first])) for i in near]
    return out


def _solved(sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) within each block of ``sets`` (slot, grp, block, doc_id, text); blocks of one slot are in memory together.

    Texts travel rather than their shingles: they compress, hashes don't.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("grp", "ascending"), ("block", "ascending")])
        group, block, ids = (rows[c].to_numpy() for c in ("grp", "block", "doc_id"))
        cuts = np.flatnonzero(np.append(True, (np.diff(group) != 0) | (np.diff(block) != 0)))
        out = []
        for a, b in zip(cuts, np.append(cuts[1:], len(ids))):
            own = []
            for _, _, data, offsets in blocks(rows["text"].slice(a, b - a), 1 << 23):
                shingled, ends = _sets(data, offsets, size)
                own += np.split(shingled, ends[1:-1])
            out += linked(ids[a:b], own, percent)
        a, b = zip(*out) if out else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return sets.select("slot", "grp", "block", "doc_id", "text").groupBy("slot").applyInArrow(solve, "a long, b long")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links).

    Documents link if the intersection of their sets holds at least
    ``percent`` of the union.
    """
    indexed = materialize(_indexed(docs, size, percent).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    chosen = indexed.where("prefix is not null and doc_id is not null")
    # Equal sets have equal shingles: one row stands for all.
    firsts = chosen.groupBy("signature").agg(
        F.min(F.struct("doc_id", "row")).alias("at"), F.min("n").alias("n"), F.first("prefix").alias("prefix")
    )
    firsts = materialize(firsts.select("signature", "at.*", "n", "prefix"), "distinct-sets")
    copies = chosen.select("doc_id", "signature").join(firsts.select("signature", F.col("doc_id").alias("same")), "signature")

    lists = firsts.select("doc_id", F.explode("prefix").alias("hash"))
    least = lists.groupBy("hash").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("_last")).where("b < _last")
    groups = components(lists.join(least, "hash").select(F.col("doc_id").alias("a"), "b"), "candidate-groups")
    # Groups are cut into blocks by their loads alone; the texts follow once, to where they are compared.
    members = firsts.join(groups, F.col("doc_id") == F.col("id")).select("row", F.col("component_id").alias("grp"), "n")
    members = materialize(members, "candidate-members")
    loads = members.groupBy("grp").agg(F.sum("n").alias("load"))
    total, largest = loads.agg(F.sum("load"), F.max("load")).first()
    links = copies.select(F.col("doc_id").alias("a"), F.col("same").alias("b"))
    if total:
        tasks = -(-total // TASK_SHINGLES) * 8
        parts = F.ceil(F.col("load") / BLOCK_SHINGLES)
        dealt = members.join(loads.select("grp", parts.alias("parts")), "grp").select("row", "grp", "parts", "n")
        dealt = chosen.select("row", "doc_id", "text").join(dealt, "row")
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id"), "parts"))
        name = F.xxhash64("grp", "block")  # small groups share slots, blocks of large ones do not
        dealt = dealt.withColumn("slot", F.when(F.col("parts") > 1, name).otherwise(F.pmod(name, F.lit(tasks))))
        dealt = materialize(dealt, "candidate-sets")
        found = materialize(_solved(dealt, size, percent), "shingle-links")
        if largest > BLOCK_SHINGLES:
            found = found.union(_across(dealt.where("parts > 1"), found, size, percent))
        links = links.union(found)
    joined = components(links, "similar-documents")
    return indexed.join(joined, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _across(dealt: DataFrame, found: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between blocks of one group: their largest components meet through one set each, all other sets meet every block."""
    inner = components(found, "block-components")
    rows = dealt.join(inner, F.col("doc_id") == F.col("id"), "left").withColumn("part", F.coalesce("component_id", "doc_id"))
    # The first set of each block's largest component meets those of the other blocks.
    sizes = rows.groupBy("grp", "block", "part").agg(F.count(F.lit(1)).alias("rows"))
    largest = sizes.groupBy("grp", "block").agg(F.max_by("part", F.struct("rows", "part")).alias("head"))
    heads = rows.join(largest.select("grp", "head"), (F.col("doc_id") == F.col("head")) & (rows["grp"] == largest["grp"]), "left_semi")
    heads = heads.withColumn("block", F.lit(-1).cast("long")).withColumn("slot", F.xxhash64("grp"))
    met = materialize(_solved(heads, size, percent), "head-links")
    outer = components(found.union(met), "group-components").withColumnsRenamed({"id": "_id", "component_id": "_outer"})
    rows = rows.select("grp", "n", "doc_id", "text").join(outer, F.col("doc_id") == F.col("_id"), "left")
    rows = materialize(rows.withColumn("part", F.coalesce("_outer", "doc_id")).drop("_id", "_outer"), "group-sets")
    sizes = rows.groupBy("grp", "part").agg(F.count(F.lit(1)).alias("rows"))
    main = sizes.groupBy("grp").agg(F.max_by("part", F.struct("rows", "part")).alias("main"))
    rows = rows.join(main, "grp").withColumn("rest", F.col("part") != F.col("main"))
    # Blocks are dealt anew: first those of the main component, then those of the rest.
    count = [F.ceil(F.sum(F.when(F.col("rest") == side, F.col("n"))) / BLOCK_SHINGLES) for side in (False, True)]
    plan = rows.groupBy("grp").agg(count[0].alias("mains"), count[1].alias("rests")).where("rests > 0")
    plan = materialize(plan, "block-pairs")
    pairs = plan.agg(F.sum(F.expr("mains * rests + rests * (rests - 1) / 2"))).first()[0]
    if not pairs:
        return met
    code, total = F.xxhash64("doc_id"), F.col("mains") + F.col("rests")
    rows = rows.join(plan, "grp").withColumn("own", F.when(F.col("rest"), F.col("mains") + F.pmod(code, "rests")).otherwise(F.pmod(code, "mains")))
    first = F.when(F.col("rest"), F.lit(0).cast("long")).otherwise(F.col("mains"))
    rows = rows.withColumn("other", F.explode(F.sequence(first, total - 1))).where("other <> own")
    rows = rows.withColumn("block", F.least("own", "other") * total + F.greatest("own", "other"))
    return met.union(_solved(rows.withColumn("slot", F.xxhash64("grp", "block")).repartition(int(pairs), "slot"), size, percent))


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, all columns, with only the smallest doc_id of each component.

    Of rows with equal doc_id (null included) and equal text, one stays. Rows
    of one doc_id with different texts are parts of one document and stay.
    """
    gone = similar_documents(docs, size, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    rows = rows.join(gone, F.col("doc.doc_id") == F.col("_gone"), "left_anti")
    # Only rows that occur again are gathered by their key; partial results keep frequent ones small.
    key = F.struct("doc.doc_id", F.xxhash64("doc.text").alias("a"), F.xxhash64(F.lit(1), "doc.text").alias("b"))
    rows = rows.withColumn("key", key)
    again = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("key").alias("_again"))
    again = materialize(again, "repeated-rows")
    same = F.col("key").eqNullSafe(F.col("_again"))
    firsts = rows.join(again, same, "left_semi").groupBy("key").agg(F.first("doc").alias("doc"))
    return rows.join(again, same, "left_anti").select("doc.*").union(firsts.select("doc.*"))
