"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The functions work on the UTF-8 bytes of an Arrow string column, so no Python
object is made per word. Work is done in blocks of a few megabytes; memory
follows the block size, not the length of a text. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C13  # odd, 3 modulo 4: powers keep their low bits apart
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xA0761D6478BD642F)


class Alphabet(NamedTuple):
    """How bytes make words: ``separator`` per byte value and a random ``code`` (0 for separators)."""

    separator: np.ndarray
    code: np.ndarray


class Words(NamedTuple):
    """Words of a block: hash, first byte in the block, and the number of words of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def alphabet(separators: bytes, fold_case: bool) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``fold_case`` reads A-Z as a-z."""
    sep = np.zeros(256, bool)
    sep[np.frombuffer(separators, np.uint8)] = True
    code = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        code[65:91] = code[97:123]
    code[sep] = 0
    return Alphabet(sep, code)


#: White space between words: space and the control characters tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is no letter or digit.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the next block."""

    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    if size not in _tables:
        _tables.clear()
        _tables[size] = table(_BASE), table(pow(_BASE, -1, 2**64))
    return _tables[size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h *= _MIX
    h ^= h >> np.uint64(29)
    h *= _STEP
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at.astype(np.int64)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``size`` bytes: first row, end row, their bytes and offsets in these."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    data, at = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, "right")) - 1)
        yield low, high, data[at[low] : at[high]], at[low : high + 1] - at[low]
        low = high


def split_words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet) -> Words:
    """Words of the texts that ``offsets`` cut out of ``data``."""
    hashes, starts = [], []
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    low = 0
    while low < len(data):
        high = min(len(data), low + 2 * BLOCK_BYTES)
        while high < len(data):  # cut only where a word ends, however long it is
            gaps = np.flatnonzero(letters.separator[data[max(low, high - BLOCK_BYTES) : high]])
            if len(gaps):
                high = max(low, high - BLOCK_BYTES) + int(gaps[-1]) + 1
                break
            high = min(len(data), high + BLOCK_BYTES)
        part = data[low:high]
        gap = letters.separator[part]
        begins = ~gap
        begins[1:] &= gap[:-1] | edge[low + 1 : high]
        first = np.flatnonzero(begins)
        if len(first):
            size = 1 << max(16, int(high - low - 1).bit_length())
            power, inverse = _powers(size)
            hashes.append(mixed(np.add.reduceat(letters.code[part] * power[: len(part)], first) * inverse[first]))
            starts.append(first + low)
        low = high
    at = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
        at,
        np.diff(np.searchsorted(at, offsets)),
    )


def shingles(words: Words, size: int, keep_short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text, in order, and their number per text.

    With ``keep_short`` a text of fewer words gives its whole sequence as one.
    """
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    factor = np.uint64(1)
    ends = np.cumsum(words.counts)
    last = np.repeat(ends, words.counts)  # end of the text each word is in
    place = np.arange(n)
    for j in range(min(size, n)):
        part = words.hashes[j:] * factor
        part[place[: n - j] + j >= last[: n - j]] = 0
        total[: n - j] += part
        factor = np.uint64(int(factor) * int(_STEP) % 2**64)
    counts = np.maximum(words.counts - size + 1, 0)
    if keep_short:
        counts = np.maximum(counts, np.minimum(words.counts, 1))
    keep = place - np.repeat(ends - words.counts, words.counts) < np.repeat(counts, words.counts)
    return mixed(total[keep]), counts
