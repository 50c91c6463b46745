"""Stretches of words that repeat with a short period, such as loops of generated text.

Every such run holds a Lyndon word (a word sequence smaller than each of its
own endings) as its root, in one of two opposite orders of the words, and the
root is the longest Lyndon word that begins at its place. Grouping suffixes by
these words, as the first phase of a linear suffix sorter does, therefore
names all roots: :func:`lyndon_lengths` does it once for each order. Roots are
then extended in both directions as far as the text agrees with itself.

Only parts of a text where 16 words in a row occur again soon after go through
that search. No run of the wanted length lies outside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import WHITE_SPACE, alphabet, blocks, mixed, shingles, split_words

_LETTERS = alphabet(WHITE_SPACE, fold_case=False)
#: A run has at least so many words and periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Any run repeats so many words in a row: what follows its first period is at least that long.
_SHARED = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each place of ``codes``.

    Places are held in groups that share a beginning, ordered by it. From the
    greatest group down, the beginning of every member is final; it is appended
    to the beginning of the nearest place on its left that isn't final yet,
    which moves that place to a greater group.
    """
    n = len(codes)
    rank = {c: g for g, c in enumerate(sorted(set(codes)))}
    group = [rank[c] for c in codes]
    members: list[list[int]] = [[] for _ in rank]
    for i, g in enumerate(group):
        members[g].append(i)
    width = [1] * len(rank)
    below, above = list(range(-1, len(rank) - 1)), list(range(1, len(rank) + 1))
    left, right = list(range(-1, n)), list(range(1, n + 2))  # neighbours among places that aren't final
    out = [1] * n
    g = len(rank) - 1
    while g >= 0:
        own = sorted(i for i in members[g] if group[i] == g)
        length, heads, gained = width[g], {}, {}
        for i in own:
            before = left[i]
            head = heads[i] = heads.get(before, before)
            gained[head] = gained.get(head, 0) + 1
            out[i] = length
        for i in own:
            left[right[i]] = left[i]
            if left[i] >= 0:
                right[left[i]] = right[i]
        gained.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for head, times in gained.items():
            moved.setdefault((group[head], times), []).append(head)
        last, under = -1, -1
        for old, times in sorted(moved):  # the more often the greatest word follows, the greater
            under = under if old == last else old
            new = len(members)
            members.append(moved[old, times])
            width.append(width[old] + times * length)
            for head in members[new]:
                group[head] = new
            over = above[under]
            below.append(under)
            above.append(over)
            above[under] = new
            if over < new:
                below[over] = new
            last, under = old, new
        g = below[g]
    return out


def _agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """Number of leading elements that are equal."""
    low, step, size = 0, 32, min(len(x), len(y))
    while low < size:
        differ = np.flatnonzero(x[low : min(low + step, size)] != y[low : min(low + step, size)])
        if len(differ):
            return low + int(differ[0])
        low, step = low + step, step * 2
    return size


def _parts(codes: np.ndarray, near: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of a text that hold all its runs, without overlap.

    ``begins`` are places whose next 16 words occur again, ``near`` places
    further on. A run of period q makes at least 2q - 15 such places in a row.
    """
    cuts = np.flatnonzero(np.diff(begins) != 1) + 1
    low = high = 0
    for own, steps in zip(np.split(begins, cuts), np.split(near, cuts)):
        longest = (len(own) + _SHARED - 1) // (LEAST_PERIODS - 1)
        if not len(own) or steps.min() > longest:
            continue
        begin, end = int(own[0]), min(len(codes), int(own[-1]) + _SHARED + longest + 1)
        if begin > high:
            if high:
                yield low, high
            low = begin
        high = max(high, end)
        low = min(low, begin)
    if high:
        yield low, high


def word_runs(codes: np.ndarray, parts: Iterator[tuple[int, int]] | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a text given as word codes, by start and period."""
    found = set()
    for low, high in parts if parts is not None else [(0, len(codes))]:
        _, own = np.unique(codes[low:high], return_inverse=True)
        for ranks in (own, -own):
            length = np.array(lyndon_lengths(ranks.tolist()), np.int64)
            place = np.arange(len(length))
            place = place[place + length < len(length)]
            after = place + length[place]
            place = place[(length[after] == length[place]) & (ranks[after] == ranks[place])]
            ends: dict[int, int] = {}
            for i, q in zip((place + low).tolist(), length[place].tolist()):
                if i + 2 * q <= ends.get(q, 0):
                    continue  # another root of the last run with this period
                end = i + q + _agreeing(codes[i:], codes[i + q :])
                start = i - _agreeing(codes[:i][::-1], codes[: i + q][::-1])
                if end - start >= 2 * q:
                    ends[q] = end
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    found.add((start, end - start, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _again(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of hashes that occur again later, ascending, and how far on the next one is."""
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes)
    order = at[np.argsort(hashes[at], kind="stable")]
    same = hashes[order[1:]] == hashes[order[:-1]]
    place, step = order[:-1][same], np.diff(order)[same]
    by_place = np.argsort(place)
    return place[by_place], step[by_place]


def find_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, runs, kept.

    ``runs`` lists start (number of the word, from 0), length and period, in
    words, of each stretch of consecutive words that repeats with that
    smallest period, holds 24 words and three periods at least, and can't be
    extended. ``kept`` is the text with the first period of every run only,
    words joined by one space. Words are cut at ASCII white space. Null and
    empty texts have no words; repeated rows and null ids are kept.
    """
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in blocks(batch.column("text")):
                words = split_words(data, offsets, _LETTERS)
                ends = np.concatenate([[0], np.cumsum(words.counts)])
                phrases, counts = shingles(words, _SHARED, keep_short=False)
                text = np.repeat(np.arange(high - low), counts)
                place, step = _again(mixed(phrases + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
                firsts = np.concatenate([[0], np.cumsum(counts)])
                cuts = np.searchsorted(place, firsts)
                runs, kept = [], []
                for i in range(high - low):
                    own = data[offsets[i] : offsets[i + 1]].tobytes().split()
                    a, b = cuts[i], cuts[i + 1]
                    found = []
                    if b > a:
                        codes = words.hashes[ends[i] : ends[i + 1]]
                        found = word_runs(codes, _parts(codes, step[a:b], place[a:b] - firsts[i]))
                    if found:
                        drop = np.zeros(len(own), bool)
                        for start, length, period in found:
                            drop[start + period : start + length] = True
                        own = [own[k] for k in np.flatnonzero(~drop)]
                    runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low).cast(pa.int64()), pa.array(words.counts, pa.int64()),
                     pa.array(runs, pa.list_(span)), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "kept"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"
    )
