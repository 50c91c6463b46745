"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into full windows and one rest each. Rests are combined by
minimum bin slack: for the longest rest left, a subset-sum search over the
lengths still available (bits of one integer mark the sums within reach) finds
the others that fill a window closest to its capacity. The search sees only
how many rests of each length there are, so its size is bounded by the
capacity; the found pattern is used as often as the counts allow. Spark then
deals the documents into the patterns.

Documents that have a place in an order, such as a mixture of sources, are
packed stretch by stretch, so that the sequences follow that order.

Null and empty texts consist of the end token alone.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.io import materialize
from .ranks import numbered
from .words import blocks, mixed

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes hashed at once.
_CHUNK = 1 << 21
#: Places that are packed together when sequences follow an order.
STRETCH = 1 << 13


class Encoder:
    """Token ids of many texts, for a byte-level BPE vocabulary stored as ``tokenizer.json``.

    Text is cut before white space that follows other text, where no token
    can cross; each distinct piece of a block is encoded once.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
        chars = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(chars[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self._bytes[i] = len(token)
        self._code = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._power = np.multiply.accumulate(np.full(_CHUNK, 0x9E3779B97F4A7C13, np.uint64))
        self._inverse = np.multiply.accumulate(np.full(_CHUNK, pow(0x9E3779B97F4A7C13, -1, 2**64), np.uint64))

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin: each text, and white space after anything but white space."""
        space = _SPACE[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = space[1:] & ~space[:-1]
        at = np.flatnonzero(begins)
        # White space beyond ASCII ends in these bytes; what follows may belong to the same token.
        two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
        begins[at[(two == 0xC2) | (three == 0xE1) | (three == 0xE2) | (three == 0xE3)]] = False
        begins[offsets] = True
        return np.flatnonzero(begins[:-1])

    def _hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        out = np.zeros(len(starts), np.uint64)
        ends = np.append(starts[1:], len(data))
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + _CHUNK, "right")))
            part = data[starts[i] : ends[j - 1]]
            if len(part) <= _CHUNK:
                sums = np.add.reduceat(self._code[part] * self._power[: len(part)], starts[i:j] - starts[i])
                out[i:j] = mixed(sums * self._inverse[starts[i:j] - starts[i]])
            else:  # one piece without white space for megabytes
                out[i] = zlib.crc32(part) + (len(part) << 32)
            i = j
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts after one another, and where each text's ids begin and end."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = self._pieces(data, offsets)
        ends = np.append(starts[1:], len(data))
        _, first, piece = np.unique(self._hashes(data, starts), return_index=True, return_inverse=True)
        raw = data.tobytes()
        ids, counts = [], []
        for a in range(0, len(first), 4096):
            part = [raw[starts[k] : ends[k]] for k in first[a : a + 4096]]
            # A piece without white space in front would join the one before it: encode those alone.
            joined = [i for i, p in enumerate(part) if _SPACE[p[0]] and p[-1:] > b" " and p[-1] < 0x80]
            alone = sorted(set(range(len(part))) - set(joined))
            found: list[np.ndarray | None] = [None] * len(part)
            if joined:
                flat = np.array(self._encode(b"".join(part[i] for i in joined)), np.uint32)
                bounds = np.cumsum(self._bytes[flat])
                cuts = np.searchsorted(bounds, np.cumsum([len(part[i]) for i in joined])) + 1
                for i, own in zip(joined, np.split(flat, cuts[:-1])):
                    found[i] = own
            for i in alone:
                found[i] = np.array(self._encode(part[i]), np.uint32)
            ids += found
            counts += [len(f) for f in found]
        flat, count = np.concatenate(ids), np.array(counts)
        begin = np.cumsum(count) - count
        size = count[piece]
        total = np.append(0, np.cumsum(size))
        out = flat[np.arange(total[-1]) + np.repeat(begin[piece] - total[:-1], size)]
        return out, total[np.searchsorted(starts, offsets)]

    def _encode(self, text: bytes) -> list[int]:
        return self._encoding.encode(text.decode(), allowed_special="all")


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False, order: str | None = None) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, start, length, ids_crc32, doc_tokens and, if asked for, ids and ``order`` as _place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            doc_ids = batch.column("doc_id").cast(pa.int64())
            for low, _, data, offsets in blocks(batch.column("text"), 1 << 24):
                ids, at = encoder.encode(data, offsets)
                rows, lists = [], []
                for i in range(len(offsets) - 1):
                    own = np.append(ids[at[i] : at[i + 1]], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        rows.append((low + i, start, len(piece), zlib.crc32(piece), len(own)))
                        lists.append(piece if with_ids else None)
                columns = np.array(rows, np.int64).T
                arrays = [doc_ids.take(pa.array(columns[0])), *[pa.array(c) for c in columns[1:]]]
                arrays += [pa.array(lists, pa.list_(pa.int32()))] if with_ids else []
                arrays += [batch.column("_place").take(pa.array(columns[0]))] if order else []
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids + ["_place"] * bool(order)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    place = [F.col(order).cast("long").alias("_place")] if order else []
    return docs.select("doc_id", "text", *place).mapInArrow(cut, schema + ", _place long" * bool(order))


def fill(left: dict[int, int], target: int) -> dict[int, int]:
    """Lengths, with counts within ``left``, whose sum comes closest to ``target`` from below."""
    reach, steps = 1, []
    for length in sorted((n for n in left if n <= target and left[n]), reverse=True):
        before, count, step = reach, min(left[length], target // length), 1
        while count:  # counts in powers of two reach every multiple
            take = min(step, count)
            reach |= (reach << (length * take)) & ((2 << target) - 1)
            count, step = count - take, step * 2
        steps.append((length, before))
        if reach >> target & 1:
            break
    rest, used = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> rest & 1:
            used[length] = used.get(length, 0) + 1
            rest -= length
    return used


def patterns(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings of a window and how many windows use each; together they take every piece."""
    left, found = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        used = fill(left, capacity - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(left[n] // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        found.append((used, times))
    return found


def _dealing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go: length, first number of that length, uses in a sequence, first sequence, offset."""
    rows, sequence, taken = [], 0, dict.fromkeys(counts, 0)
    for used, times in patterns(counts, capacity):
        offset = 0
        for length, uses in sorted(used.items(), reverse=True):
            rows.append((length, taken[length], uses, sequence, offset))
            taken[length] += uses * times
            offset += length * uses
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _places(table: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, by their length and their number within it."""
    key = table[:, 0] * (1 << 50) + table[:, 1]
    own = table[np.searchsorted(key, length * (1 << 50) + number, "right") - 1] if len(table) else table[:0]
    since = number - own[:, 1]
    return own[:, 3] + since // own[:, 2], own[:, 4] + since % own[:, 2] * length


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, with_ids: bool = False, order: str | None = None
) -> DataFrame:
    """All documents as pieces with their place: ``sequence_id`` and ``offset`` in it.

    ``tokenizer`` is the path of the vocabulary, readable on every executor.
    Sequences hold at most ``capacity`` tokens, without gaps from 0. With
    ``order``, a column of places from 0, sequences follow these places.
    """
    pieces = cut_documents(docs, tokenizer, capacity, end_id, with_ids, order)
    if order:
        return _packed_in_order(pieces, capacity)
    pieces = materialize(pieces, "token-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = _dealing(counts, capacity)
    kept = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _places(table, batch.column("length").to_numpy(), batch.column("_number").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, found)], names=[*kept, "sequence_id", "offset"]
            )

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return numbered(pieces, "length", ["doc_id", "start"], "_number").mapInArrow(place, schema)


def _packed_in_order(pieces: DataFrame, capacity: int) -> DataFrame:
    """Packs each stretch of places by itself; its sequences follow those of the stretch before."""
    kept = [c for c in pieces.columns if c != "_place"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("_place", "ascending"), ("start", "ascending")])
        length = rows["length"].to_numpy()
        sizes, counts = np.unique(length, return_counts=True)
        by_length, number = np.argsort(length, kind="stable"), np.zeros(len(length), np.int64)
        number[by_length] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
        sequence, offset = _places(_dealing(dict(zip(sizes.tolist(), counts.tolist())), capacity), length, number)
        # Sequences are numbered in the order of their longest pieces.
        rank = np.argsort(sequence[offset == 0])
        out = [rows["_stretch"], *(rows[c] for c in kept), pa.array(rank[sequence]), pa.array(offset)]
        yield from pa.Table.from_arrays(out, names=["_stretch", *kept, "sequence_id", "offset"]).to_batches()

    schema = "_stretch long, " + ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes if n in kept) + ", sequence_id long, offset long"
    cut = pieces.withColumn("_stretch", F.floor(F.col("_place") / STRETCH))
    packed = materialize(cut.groupBy("_stretch").applyInArrow(place, schema), "packed-stretches")
    sizes = packed.groupBy("_stretch").agg((F.max("sequence_id") + 1).alias("_size"))
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row for each stretch
    starts = sizes.select("_stretch", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    number = (F.col("sequence_id") + F.col("_start")).alias("sequence_id")
    return packed.join(F.broadcast(starts), "_stretch").select(*kept, number, "offset")
