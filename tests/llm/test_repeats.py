"""Which phrases occur again: exact answers, and sizes that follow the corpus."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from qualm.llm import lines, repeats
from qualm.llm.words import WHITE_SPACE, alphabet, split_words


@pytest.mark.parametrize("range_bytes", [1 << 22, 64])
def test_words_that_occur_again(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(repeats, "RANGE_BYTES", range_bytes)
    letters = alphabet(WHITE_SPACE, fold_case=False)
    hashes_of = lambda data, offsets: split_words(data, offsets, letters).hashes
    rng = np.random.default_rng(range_bytes)
    texts = [" ".join(f"w{int(k)}" for k in rng.zipf(1.3, 200) % 5000) for _ in range(60)] + [None, ""]
    counts = collections.Counter(w for t in texts for w in (t or "").split())
    twice, often = repeats.repeated(spark.createDataFrame([(t,) for t in texts], "text string"), hashes_of, (2, 10)).value
    words = sorted(counts)
    found = hashes_of(np.frombuffer(" ".join(words).encode(), np.uint8), np.array([0, len(" ".join(words))]))
    for bitmap, least in ((twice, 2), (often, 10)):
        wanted, got = np.array([counts[w] >= least for w in words]), repeats.held(bitmap, found)
        assert (got >= wanted).all() and (got & ~wanted).sum() <= 0.05 * len(words)


def test_a_task_counts_no_more_of_a_larger_corpus():
    shares = [text_bytes / 2 ** repeats.sizes(text_bytes)[0] for text_bytes in (10**9, 4 * 10**9, 16 * 10**9)]
    assert max(shares) <= repeats.RANGE_BYTES


def test_resembling_sets_equal_a_full_comparison():
    """Sets of all sizes with many near copies, random ones and a token that all hold."""
    rng = np.random.default_rng(3)
    for percent in (60, 80, 100):
        sets = [np.unique(rng.integers(0, 60, rng.integers(1, 30))).astype(np.uint64) for _ in range(300)]
        sets += [np.unique(np.append(sets[i % 40][rng.random(len(sets[i % 40])) > 0.08], 7)).astype(np.uint64) for i in range(500)]
        asked = rng.random(len(sets)) > 0.2
        rows = [set(s.tolist()) for s in sets]
        want = [bool(asked[y]) and any(100 * len(rows[x] & rows[y]) >= percent * len(rows[x] | rows[y]) for x in range(y)) for y in range(len(sets))]
        assert lines.resembling(sets, asked, percent).tolist() == want
