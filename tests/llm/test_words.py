"""Spelling variants and periodic runs against plain Python on made-up texts."""

from __future__ import annotations

import collections
import random
import re

import pytest

from qualm.llm import periodic, spelling


def docs_of(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n int")  # columns with clashing names


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain_variants(counts, ratio):
    forms, out = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
        out[word] = [forms[word], None, n, len(near), counts.get(forms[word])]
    for word in out:
        root = word
        while forms[root]:
            root = forms[root]
        out[word][1] = root
    return {w: tuple(v) for w, v in out.items()}


@pytest.mark.parametrize("part", [20_000, 3])
def test_spelling_variants(spark, monkeypatch, part):
    """Few letters make many neighbours; small parts make the tries meet at many borders."""
    monkeypatch.setattr(spelling, "PART_WORDS", part)
    rng = random.Random(part)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))) for _ in range(400)} | {"a" * 3000, "a" * 2999, "a" * 3000 + "b"}
    counts = {w: rng.choice([2, 3, 20, 200, 2000]) for w in words}
    got = spelling.group_variants(spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")).collect()
    assert len(got) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == plain_variants(counts, 10)


def test_words_are_counted(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    texts = ["Letters, LETTERS letters9letters", "Étoiles étoiles Étoiles", None, "", "short short", "seldomly", "letters" * 20_000, "letters一İ"]
    got = {r.word: r.n for r in spelling.count_words(docs_of(spark, texts)).collect()}
    assert got == {"letters": 5, "Étoiles": 2}  # only A-Z are folded
    assert spelling.group_variants(spelling.count_words(docs_of(spark, [None, ""]))).collect() == []


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            shorter = any(words[i : j + q - r] == words[i + r : j + q] for r in range(1, q))
            if j > i and length >= max(24, 3 * q) and not shorter:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_text(rng):
    """Made-up words with loops inside loops, cut loops and repeated passages."""
    words = []
    while len(words) < 120:
        unit = [f"w{rng.randrange(rng.choice([2, 3, 60]))}" for _ in range(rng.randrange(1, 20))]
        words += rng.choice([unit, (unit * 9)[: rng.randrange(1, len(unit) * 7 + 2)], words[: rng.randrange(40)]])
    return rng.choice([" ", "\n", "\t "]).join(words)


def test_periodic_runs(spark):
    rng = random.Random(4)
    texts = [looping_text(rng) for _ in range(300)] + [None, "", " \n", "a " * 23, "a " * 24, "b " * 50_000, "a b " * 30]
    got = {r.doc_id: r for r in periodic.find_runs(docs_of(spark, texts)).collect()}
    assert len(got) == len(texts)
    some = collections.Counter()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert got[i].n_words == len(words) and [tuple(r) for r in got[i].runs] == runs
        assert got[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
        some[len(runs)] += 1
    assert len(some) > 3


def test_runs_of_odd_rows(spark):
    """Repeated rows and null ids are kept, and an empty table gives no rows."""
    rows = [(1, "a b " * 20), (1, "a b " * 20), (None, "a b " * 20), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.kept for r in periodic.find_runs(docs).collect()) == ["", "a b", "a b", "a b"]
    assert periodic.find_runs(docs.limit(0)).count() == 0
