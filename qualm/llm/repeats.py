"""Which hashes occur again in the corpus, as a bitmap that grows with it.

Counting every phrase of a corpus as a row of its own would cost more than
all later work. Here tasks send sorted 32-bit codes in binary blocks, one per
range of hashes, with repeats inside a block already counted; each range is
then counted by itself. The number of ranges and the size of the bitmap follow
the size of all texts, so a task's share stays level. A set bit may also stand
for another hash (which costs later steps some work, never a result), an unset
bit is certain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import blocks

#: Texts' bytes that a task counts before it sends them on, and those whose phrases make one range.
TEXT_BYTES = 1 << 23
RANGE_BYTES = 1 << 22
#: Least and most ranges and bits of a bitmap, as powers of two. The most keeps a bitmap at 128 MB.
RANGE_POWERS = 6, 12
BITMAP_POWERS = 16, 30


def sizes(text_bytes: int, maps: int = 1) -> tuple[int, int]:
    """Powers of two for the number of ranges and for the bits of each of ``maps`` bitmaps."""

    def power(wanted: int, limits: tuple[int, int]) -> int:
        return min(max(max(1, wanted - 1).bit_length(), limits[0]), limits[1])

    return power(-(-text_bytes // RANGE_BYTES), RANGE_POWERS), power(text_bytes // 8 // max(1, maps // 2), BITMAP_POWERS)


def _codes(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The 32 bits that follow those which name one of 2 ** ``ranges`` ranges."""
    return (hashes >> np.uint64(32 - ranges)).astype(np.uint32)


def _packed(codes: np.ndarray) -> bytes:
    """Ascending codes as steps, byte by byte: the high bytes are mostly zero, which a shuffle compresses."""
    return np.diff(codes, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.uint32)


def held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    ranges, size = len(bitmap).bit_length() - 1, np.uint64(bitmap.shape[1] * 8)
    at = (hashes >> np.uint64(64 - ranges)) * size + (_codes(hashes, ranges).astype(np.uint64) & (size - np.uint64(1)))
    return (bitmap.ravel()[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def repeated(
    texts: DataFrame,
    hashes_of: Callable[[np.ndarray, np.ndarray], np.ndarray],
    least: tuple[int, ...] = (2,),
) -> Broadcast:
    """For each count in ``least``, a bitmap (a row per range) of the hashes that occur so often in all ``texts``.

    ``hashes_of`` takes the bytes and offsets of some texts and returns the
    hashes to be counted.
    """
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    ranges, bits = sizes(total, len(least))
    count_of, size = 1 << ranges, 1 << (bits - ranges)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column("text"), TEXT_BYTES):
                found, counts = np.unique(hashes_of(data, offsets) >> np.uint64(32 - ranges), return_counts=True)
                cuts = np.searchsorted(found, np.arange(0, count_of + 1, dtype=np.uint64) << np.uint64(32))
                codes, counts = found.astype(np.uint32), np.minimum(counts, 65_535).astype(np.uint16)
                more = [np.flatnonzero(counts[a:b] > 1).astype(np.uint32) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(count_of, dtype=np.int32)),
                        pa.array([_packed(codes[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        pa.array([m.tobytes() for m in more], pa.binary()),
                        pa.array([counts[a:b][m].tobytes() for m, a, b in zip(more, cuts, cuts[1:])], pa.binary()),
                    ],
                    names=["range", "codes", "places", "counts"],
                )

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, extra, weight = [], [], []
        for batch in batches:
            for own, places, counts in zip(*(batch.column(c).to_pylist() for c in ("codes", "places", "counts"))):
                codes.append(_unpacked(own))
                extra.append(codes[-1][np.frombuffer(places, np.uint32)])
                weight.append(np.frombuffer(counts, np.uint16).astype(np.int64) - 1)
        found, total = np.unique(np.concatenate(codes), return_counts=True)
        np.add.at(total, np.searchsorted(found, np.concatenate(extra)), np.concatenate(weight))
        maps = []
        for n in least:
            flags = np.zeros(size, np.uint8)
            flags[found[total >= n] & np.uint32(size - 1)] = 1
            maps.append(np.packbits(flags, bitorder="little").tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()] * len(least), pa.int32()), pa.array(range(len(least)), pa.int32()), pa.array(maps, pa.binary())],
            names=["range", "level", "bits"],
        )

    rows = (
        texts.select("text")
        .mapInArrow(send, "range int, codes binary, places binary, counts binary")
        .groupBy("range")
        .applyInArrow(count, "range int, level int, bits binary")
    )
    maps = np.zeros((len(least), count_of, size // 8), np.uint8)
    for row in rows.toLocalIterator():
        maps[row["level"], row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return texts.sparkSession.sparkContext.broadcast(maps)
