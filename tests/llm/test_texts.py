"""Text operators against plain Python on small tables, and on odd and empty ones."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from qualm.llm import fingerprints, jaccard, licenses, lines, mixing, packing, queries, substrings
from qualm.llm.words import WHITE_SPACE, alphabet, split_words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty, blank, short and very long texts, repeats, ties and extra columns with clashing names."""
    long = " ".join(f"w{i % 977}x{i % 31}" for i in range(60_000))
    rows = [
        (1, "one two three four five six seven", "en", None), (1, "one two three four five six seven", "en", None),
        (2, None, None, "a"), (3, "", "en", "a"), (4, " \n\t ", "en", "b"), (5, "word", "en", "b"), (6, long, "en", "b"),
        (7, long, "fr", "b"), (None, "a text without an id that has several words", "en", "b"), (8, "é ü \U0001f600!\x00x", "de", None),
    ]
    rows = [(i, t, lang, s, 7, 1.5, "z") for i, t, lang, s in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long, score double, hash string")


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def random_texts(seed, n=120):
    """Made-up texts with copies, edits, shared passages and runs of one word."""
    rng = np.random.default_rng(seed)
    words = [f"t{i}" for i in range(300)]
    shared = list(rng.choice(words, 30))
    texts = []
    for _ in range(n):
        kind = rng.integers(5)
        own = list(rng.choice(words, rng.integers(1, 90)))
        if kind == 0 and texts:
            own = texts[rng.integers(len(texts))].split(" ")
            own[rng.integers(len(own))] = "edit"
        elif kind == 1:
            own[5:5] = shared
        elif kind == 2:
            own[3:3] = ["same"] * 45
        texts.append(" ".join(own))
    return texts


def test_words_are_the_same_in_small_blocks(monkeypatch):
    data = np.frombuffer(("ab  c\tab " * 50 + "x" * 300 + " ab").encode(), np.uint8)
    letters = alphabet(WHITE_SPACE, fold_case=True)
    whole = split_words(data, np.array([0, len(data)]), letters)
    monkeypatch.setattr("qualm.llm.words.BLOCK_BYTES", 16)
    parts = split_words(data, np.array([0, len(data)]), letters)
    assert (whole.hashes == parts.hashes).all() and (whole.starts == parts.starts).all()
    assert len(whole.hashes) == len(data.tobytes().split())


def test_repeated_passages(spark):
    texts = random_texts(1)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = text.split()
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone[k : k + 20] |= window in seen
            seen.add(window)
        want[i] = (int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g))
    got = {r.doc_id: (r.n_removed, r.kept) for r in substrings.remove_repeats(docs_of(spark, texts)).collect()}
    assert got == want


@pytest.mark.parametrize("block", [1 << 20, 150])
def test_similar_documents(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    texts = random_texts(2)
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in (t.split() for t in texts)]
    root = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs_of(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [1 << 19, 120])
def test_repeated_lines(spark, monkeypatch, block):
    monkeypatch.setattr(lines, "BLOCK_TOKENS", block)
    texts = ["\n".join(random_texts(s, 4)) for s in range(3, 33)] + [random_texts(3, 4)[0]]
    texts += ["Read more\nt1 t2 t3", "read  more\n\nt1 t2 t3 t4", "t1 t2 t3\nmore read", "Read more"]
    seen, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            words = line.lower().split()
            own = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
            if not own or not any(100 * len(own & s) >= 80 * len(own | s) for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        if any(line.split() for line in kept):
            want[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs_of(spark, texts)).collect()} == want


def test_no_comparison_holds_more_than_two_blocks(spark, monkeypatch):
    """Many unlike texts around one passage form a single large group."""
    passage = " ".join(f"t{i}" for i in range(88))
    texts = [" ".join([passage, *(f"own{i}x{k}" for k in range(16))]) for i in range(60)]
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 1000)
    monkeypatch.setattr(lines, "BLOCK_TOKENS", 1000)
    held = {}
    for module, name, text in ((jaccard, "_solved", "text"), (lines, "_later", "words")):

        def watch(sets, *more, call=getattr(module, name), key=name, text=text):
            sizes = sets.groupBy("grp", "block").agg(F.sum(F.size(F.split(F.col(text).cast("string"), " ")) - 4).alias("n"))
            held.setdefault(key, []).append(sizes.agg(F.max("n")).first()[0])
            return call(sets, *more)

        monkeypatch.setattr(module, name, watch)
    assert jaccard.similar_documents(docs_of(spark, texts)).where("doc_id <> component_id").count() == 0
    assert lines.repeated_lines(docs_of(spark, texts)).count() == 0
    assert all(len(h) > 1 and max(h) < 4000 for h in held.values()), held


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [*random_texts(4, 60), "", "a \n\nb", "x<|endoftext|> y", "é   z  ", "w" * 5000]
    plain = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack(docs_of(spark, texts), TOKENIZER, capacity=256, with_ids=True).collect()
    ids, used = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
        used[r.sequence_id].append((r.offset, r.length))
    assert [ids[i] for i in range(len(texts))] == [plain.encode(t, add_special_tokens=False).ids + [0] for t in texts]
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(used) <= sum(len(i) for i in ids.values()) / 256 + 2


def test_sequences_follow_the_mixture(spark, monkeypatch):
    """A small source that is used up early in the mixture is found in early sequences only."""
    monkeypatch.setattr(packing, "STRETCH", 64, raising=False)
    rows = [(i, "word " * (100 + i * 37 % 300), "small" if i % 10 == 0 else "large") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.packed(spark, corpus_pipeline.mixed(spark, docs, ""), "").collect()
    used, filled = {r.sequence_id for r in got}, collections.Counter()
    assert len(got) == 400 and used == set(range(len(used)))
    for r in got:
        filled[r.sequence_id] += r.length
        assert r.doc_id % 10 or r.sequence_id < 0.7 * len(used)
    assert max(filled.values()) <= 1024 and len(used) < sum(filled.values()) / 1024 + 15
    for sequence in used:
        end = 0
        for offset, length in sorted((r.offset, r.length) for r in got if r.sequence_id == sequence):
            assert offset == end
            end += length


def test_fill_is_the_best_sum():
    rng = np.random.default_rng(5)
    for _ in range(50):
        left = {int(n): int(c) for n, c in zip(rng.integers(2, 40, 4), rng.integers(1, 4, 4))}
        sums = {0}
        for n, c in left.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        used = packing.fill(left, 60)
        assert all(left[n] >= k for n, k in used.items())
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= 60)


@pytest.mark.parametrize("weights", [[5, 3, 2], [1, 1, 1], [0.5137, 0.3859, 0.1, 0.0004], [n**0.5 for n in (70_001, 9_000, 333, 12)]])
def test_mixture_stays_within_one_block(weights):
    """Every source keeps to its exact share over 100,000 blocks, and to a new one when another is used up."""
    rows = mixing.schedule({str(i): 100_000 for i in range(len(weights))}, {str(i): w for i, w in enumerate(weights)})
    placed = np.concatenate([slots for *_, slots in rows])
    assert (np.sort(placed) == np.arange(100_000 * len(weights))).all()
    stretches = [{}]
    for source, first, end, slots in rows:
        assert end - first == len(slots)
        if source in stretches[-1]:
            stretches.append({})
        stretches[-1][source] = np.array(slots)
    for parts in stretches:
        begin, end = min(p[0] for p in parts.values()), max(p[-1] for p in parts.values()) + 1
        total, time = sum(weights[int(s)] for s in parts), np.arange(1, end - begin + 1)
        for source, slots in parts.items():
            had = np.cumsum(np.bincount(slots - begin, minlength=end - begin))
            assert np.abs(had - time * (weights[int(source)] / total)).max() < 1 + 1e-9


def test_mixing_keeps_every_row(spark):
    rows = [(i, "a" if i % 3 else None) for i in range(500)] + [(i, "b") for i in range(500, 540)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), block_rows=4).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows] and len({r.position for r in got}) == len(got)
    own = spark.createDataFrame([(1, "a", "x", "y", "t")], "doc_id long, source string, position string, block string, text string")
    assert corpus_pipeline.mixed(spark, own, "").collect() == [(1, "a", "y", "t", 0)]


def test_fingerprints_of_edited_texts(spark):
    texts = random_texts(6, 40) + [None, ""]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs_of(spark, texts)).collect()}
    order = sorted(range(len(texts)), reverse=True)
    for k, i in enumerate(order):
        text, after = texts[i] or "", texts[order[(k + 1) % len(order)]] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_next == 1 - bin(int(got[i].fingerprint, 16) ^ int(got[order[(k + 1) % len(order)]].fingerprint, 16)).count("1") / 64


def simhash(text):
    votes = [0] * 64
    for word in re.findall(r"[^\W_]+", text.lower()):
        weight = 1 if len(word) < 4 else 4
        bits = xxhash.xxh64_intdigest(word.encode(), 42)
        votes = [v + (weight if bits >> k & 1 else -weight) for k, v in enumerate(votes)]
    return sum(1 << k for k, v in enumerate(votes) if v > 0)


def test_fingerprints_equal_plain_ones(spark):
    texts = random_texts(8, 30)
    long = " ".join(f"word{i % 97}" for i in range(400))
    texts += [long, long, f"{long} end", f"start {long}", None, "", "?!"]
    prints = [simhash(t or "") for t in texts]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        edited = simhash(text[: len(text) - len(text) // 2] + after[: len(text) // 2])
        assert (int(got[i].fingerprint, 16), int(got[i].edited_fingerprint, 16)) == (prints[i], edited)
        assert got[i].near_edited == 1 - (prints[i] ^ edited).bit_count() / 64
        assert got[i].n_near == sum(0 < (prints[i] ^ p).bit_count() <= 3 for p in set(prints))
    assert any(r.n_near for r in got.values())


def test_near_fingerprints_are_all_found(spark):
    rng = np.random.default_rng(7)
    base = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 30)]
    near = [b ^ (1 << int(i)) ^ (1 << int(j)) for b, i, j in zip(base, rng.integers(0, 62, 30), rng.integers(0, 62, 30))]
    values = sorted(set(base + near))
    want = {(a, b) for a in values for b in values if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
    found = fingerprints.near_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"), 3)
    assert {(r.a, r.b) for r in found.collect()} == want


def test_licenses(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "GNU General Public\nLicense, version 3", "all rights reserved, ALL rights reserved", "cc. no by", None]
    got = sorted(licenses.find_licenses(docs_of(spark, texts)).collect())
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in got] == [
        (7, 1, 2, 2), (6, 1, 1, 1), (6, 2, 0, 3), (3, 0, None, None), (0, 0, None, None)]
    assert {d.label for d in got[0].found} == {"cc-by-nc-4.0"} and {d.label for d in got[1].found} == {"gpl-3.0"}


@pytest.mark.parametrize("name, label, least", [("document_toxicity", "toxic", 0.9), ("document_quality", "quality", 0.95)])
def test_held_out_accuracy(spark, data_root, name, label, least):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null")
    rows = getattr(queries, name)(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(rows) > 500 and np.mean([r[0] == r[1] for r in rows]) > least


def test_odd_and_empty_tables(spark, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert substrings.remove_repeats(docs).count() == n
        assert jaccard.similar_documents(docs).count() == n
        assert jaccard.drop_similar(docs).columns == docs.columns
        assert lines.drop_repeated_lines(docs).columns == docs.columns
        assert licenses.find_licenses(docs).count() == n
        assert mixing.mix_sources(docs).count() == n
        assert fingerprints.edited_fingerprints(docs).count() == docs.select("doc_id", "text").distinct().count()
        assert len({(r.doc_id, r.start) for r in packing.pack(docs, TOKENIZER).collect()}) >= min(n, 9)
    for docs in (odd_docs, odd_docs.union(odd_docs)):  # a table that was loaded twice gives the same rows
        kept = [r.doc_id for r in jaccard.drop_similar(docs).collect()]
        assert len(kept) == 8 and set(kept) == {1, 2, 3, 4, 5, 6, None, 8}
