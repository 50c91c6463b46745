"""Removal of lines that resemble an earlier line, by an exact set-similarity join.

A line's tokens are its shingles of five words; a shorter line has its whole
sequence of words as one. Tokens are ordered from rare to frequent, and only
the first few of each line are indexed (prefix filter): a line with enough
tokens of its own never becomes a candidate. Candidates that share an indexed
token are compared if their lengths and the places of that token allow the
wanted similarity, and verified exactly. A line goes if any line before it, in
this or an earlier document, is that similar.

Lines end at line feeds. Lines without words stay, as do null and empty texts.
A document that loses all its words goes as a whole. "Earlier" means a smaller
doc_id, or an earlier line of the same document; null ids come last. Rows with
the same id and text are one another's equals: both stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.io import materialize
from .components import components
from .repeats import held, repeated
from .words import WHITE_SPACE, Words, alphabet, blocks, mixed, shingles, split_words

SHINGLE = 5
#: Tokens in at least so many lines come after rarer ones.
FREQUENT = 24
#: Tokens that one comparison holds in memory, and that a task takes in small groups.
BLOCK_TOKENS = 1 << 19

_LETTERS = alphabet(WHITE_SPACE, fold_case=True)
_NO_ID = np.iinfo(np.int64).max


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all lines in order, their number per line, each line's text, its number in the text, and the cuts between lines."""
    ends = np.unique(np.concatenate([offsets, np.flatnonzero(data == 0x0A) + 1]))
    words = split_words(data, offsets, _LETTERS)
    found, counts = shingles(Words(words.hashes, words.starts, np.diff(np.searchsorted(words.starts, ends))), SHINGLE, keep_short=True)
    text = np.searchsorted(offsets, ends[:-1], "right") - 1
    return found, counts, text, np.arange(len(text)) - np.searchsorted(text, text), ends


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Lines that may resemble another: place, words, indexed tokens, and a signature of the set."""
    bitmaps = repeated(rows, lambda data, offsets: _tokens(data, offsets)[0], (2, FREQUENT))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again, frequent = bitmaps.value
        for batch in batches:
            ids, texts = batch.column("id").to_numpy(), batch.column("text_hash").to_numpy()
            for low, _, data, offsets in blocks(batch.column("text"), 1 << 23):
                found, counts, text, line, cuts = _tokens(data, offsets)
                shared, late = held(again, found), held(frequent, found)
                ends = np.cumsum(counts)
                alone = np.append(0, np.cumsum(~shared))
                room = counts + (-percent * counts // 100) + 1 - (alone[ends] - alone[ends - counts])
                use = np.flatnonzero((room > 0) & (counts > 0))
                prefix, sets, sign, size = [], [], [], []
                for i in use:
                    a = ends[i] - counts[i]
                    own, at = np.unique(found[a : ends[i]], return_index=True)
                    twice, last = shared[a + at], late[a + at]
                    first = max(0, len(own) + (-percent * len(own) // 100) + 1 - int((~twice).sum()))
                    prefix.append(np.concatenate([own[twice & ~last], own[twice & last]])[:first].view(np.int64))
                    sets.append(data[cuts[i] : cuts[i + 1]].tobytes())
                    sign.append(np.array([own.sum(), mixed(own + np.uint64(len(own))).sum()]).tobytes())
                    size.append(len(own))
                at = low + text[use]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), pa.array(texts[at]), pa.array(line[use]), pa.array(size, pa.int64()),
                     pa.array(prefix, pa.list_(pa.int64())), pa.array(sets, pa.binary()), pa.array(sign, pa.binary())],
                    names=["id", "text_hash", "line", "n", "prefix", "words", "signature"],
                )

    return rows.mapInArrow(
        index, "id long, text_hash long, line long, n long, prefix array<long>, words binary, signature binary"
    )


def resembling(sets: list[np.ndarray], asked: np.ndarray, percent: int) -> np.ndarray:
    """For sets in order, which of those ``asked`` about resemble one before them.

    Tokens are ordered from rare to frequent, and each set's first ones list it
    with their place in it. Two sets that share such a token are compared if
    their sizes allow the similarity, and so do the tokens before and after
    the shared one.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(held), np.int64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(held))
    codes = rank[codes]
    codes = codes[np.lexsort((codes, owner))]
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - starts[owner]
    prefix = sizes + (-percent * sizes // 100) + 1

    lead = np.flatnonzero(place < prefix[owner])
    order = lead[np.argsort(codes[lead], kind="stable")]  # by token, then by set
    listed, listed_place = owner[order], place[order]
    entry = np.zeros(len(codes), np.int64)
    entry[order] = np.arange(len(order))
    opens = np.searchsorted(codes[order], np.arange(len(held)))

    mark, found = np.zeros(len(held), np.int64), np.zeros(len(sets), bool)
    for y in np.flatnonzero(asked & (sizes > 0)):
        own = np.arange(starts[y], starts[y] + prefix[y])
        at, end, step = opens[codes[own]], entry[own], 64
        mark[codes[starts[y] : starts[y] + sizes[y]]] = 1
        # Lists are read a stretch at a time: a set with many like it soon meets one.
        while not found[y] and (at < end).any():
            n = np.minimum(end - at, step)
            read = np.arange(n.sum()) + np.repeat(at - (np.cumsum(n) - n), n)
            x, i, j = listed[read], listed_place[read], np.repeat(np.arange(len(own)), n)
            most = np.minimum(i, j) + np.minimum(sizes[x] - i, sizes[y] - j)
            x = np.unique(x[(100 + percent) * most >= percent * (sizes[x] + sizes[y])])
            if len(x):
                cut = np.cumsum(sizes[x]) - sizes[x]
                common = np.add.reduceat(mark[codes[np.arange(sizes[x].sum()) + np.repeat(starts[x] - cut, sizes[x])]], cut)
                found[y] = ((100 + percent) * common >= percent * (sizes[x] + sizes[y])).any()
            at, step = at + n, step * 4
        mark[codes[starts[y] : starts[y] + sizes[y]]] = 0
    return found


def _later(sets: DataFrame, percent: int) -> DataFrame:
    """Signatures of ``sets`` (slot, grp, block, place, asked, signature, words) that resemble an earlier one of their block.

    Blocks of one slot are in memory together.
    Lines travel as text rather than tokens: text compresses, hashes don't.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        rows = rows.sort_by([(c, "ascending") for c in ("grp", "block", "id", "text_hash", "line")])
        group, block, asked = (rows[c].to_numpy() for c in ("grp", "block", "asked"))
        cuts = np.flatnonzero(np.append(True, (np.diff(group) != 0) | (np.diff(block) != 0)))
        found = np.zeros(len(group), bool)
        for a, b in zip(cuts, np.append(cuts[1:], len(group))):
            own = []
            for _, _, data, offsets in blocks(rows["words"].slice(a, b - a), 1 << 23):
                tokens, counts, *_ = _tokens(data, offsets)
                own += [np.unique(t) for t in np.split(tokens, np.cumsum(counts)[:-1])]
            found[a:b] = resembling(own, asked[a:b], percent)
        gone = rows.select(["signature"]).filter(pa.array(found)).combine_chunks()
        yield from gone.to_batches() or [pa.RecordBatch.from_arrays([pa.array([], pa.binary())], names=["signature"])]

    columns = ("slot", "grp", "block", "id", "text_hash", "line", "asked", "signature", "words")
    return sets.select(*columns).groupBy("slot").applyInArrow(solve, "signature binary")


def _across(large: DataFrame, gone: DataFrame, percent: int) -> DataFrame:
    """Signatures of lines that resemble an earlier one in another block of their group.

    What is left of a group forms blocks of its own. Each of them meets each
    block of the whole group by itself, so a comparison holds two blocks.
    """
    rest = large.join(gone, "signature", "left_anti")
    plan = rest.groupBy("grp").agg(F.ceil(F.sum("n") / BLOCK_TOKENS).alias("rests"), F.first("parts").alias("_parts"))
    plan = materialize(plan, "block-pairs")
    pairs = plan.agg(F.sum(F.col("rests") * F.col("_parts"))).first()[0]
    if not pairs:
        return gone.limit(0)

    def upto(end: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(end) - 1))

    whole = large.join(plan, "grp").withColumn("asked", F.lit(False)).withColumn("own", upto("rests")).withColumn("other", F.col("block"))
    rest = rest.join(plan, "grp").withColumn("own", F.pmod(F.xxhash64("row"), "rests")).withColumn("other", upto("parts"))
    both = whole.unionByName(rest.where("other <> block")).withColumn("block", F.col("own") * F.col("parts") + F.col("other"))
    return _later(both.withColumn("slot", F.xxhash64("grp", "block")).repartition(int(pairs), "slot"), percent)


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to remove: id (of the document), text_hash, line (from 0)."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    lines = materialize(_candidates(rows, percent).withColumn("row", F.monotonically_increasing_id()), "candidate-lines")
    place = F.struct("id", "text_hash", "line")
    # Equal lines have equal tokens: one row stands for all, with the place of the first.
    firsts = materialize(
        lines.groupBy("signature").agg(F.min(place).alias("place"), *[F.min(c).alias(c) for c in ("row", "n")], F.first("prefix").alias("prefix")),
        "distinct-lines",
    )
    postings = firsts.select("row", F.explode("prefix").alias("token"))
    least = postings.groupBy("token").agg(F.min("row").alias("b"), F.max("row").alias("_last")).where("b < _last")
    groups = components(postings.join(least, "token").select(F.col("row").alias("a"), "b"), "line-groups")
    # Groups are cut into blocks by their loads alone; the lines' words follow once, to where they are compared.
    members = firsts.join(groups, F.col("row") == F.col("id")).select("row", F.col("component_id").alias("grp"), "n", "place")
    members = materialize(members, "line-members")
    firsts = firsts.select("signature", "place")
    loads = members.groupBy("grp").agg(F.sum("n").alias("load"))
    total, largest = loads.agg(F.sum("load"), F.max("load")).first()
    gone = firsts.select("signature").limit(0)
    if total:
        tasks = -(-total // BLOCK_TOKENS) * 8
        dealt = members.join(loads.select("grp", F.ceil(F.col("load") / BLOCK_TOKENS).alias("parts")), "grp")
        dealt = dealt.select("row", "grp", "parts", "n", "place.*", F.pmod(F.xxhash64("row"), "parts").alias("block"), F.lit(True).alias("asked"))
        name = F.xxhash64("grp", "block")  # small groups share slots, blocks of large ones do not
        dealt = dealt.withColumn("slot", F.when(F.col("parts") > 1, name).otherwise(F.pmod(name, F.lit(tasks))))
        dealt = materialize(lines.select("row", "signature", "words").join(dealt, "row"), "line-sets")
        gone = materialize(_later(dealt, percent), "later-lines")
        if largest > BLOCK_TOKENS:
            gone = gone.union(_across(dealt.where("parts > 1"), gone, percent))
    gone = gone.distinct().select(F.col("signature").alias("_gone"))
    return (
        lines.select("id", "text_hash", "line", "signature")
        .join(firsts.withColumnRenamed("signature", "_s"), F.col("signature") == F.col("_s"))
        .join(gone, F.col("signature") == F.col("_gone"), "left")
        .where(F.col("_gone").isNotNull() | (place != F.col("place")))
        .select("id", "text_hash", "line")
    )


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the repeated lines in ``text``; other columns stay.

    Texts without repeated lines come out as they were.
    """
    marks = repeated_lines(docs, percent).groupBy("id", "text_hash").agg(F.collect_set("line").alias("lines"))
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("text_hash")
    )
    kept = F.filter(F.split("doc.text", "\n", -1), lambda _, i: ~F.array_contains("lines", i.cast("long")))
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    out = rows.join(marks, ["id", "text_hash"], "left").select("doc", "lines", text)
    out = out.where(F.col("lines").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return out.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
