"""Near-duplicate vectors against brute force, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from qualm.llm import embeddings, neighbours


def test_links_and_components(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    vectors = np.vstack([base, base[:40] + 0.15 * rng.normal(size=(40, 16)), np.repeat(base[:1], 40, axis=0)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.98 * (near.sum() - len(vectors)) <= found <= near.sum() - len(vectors)
    assert all(got[i].component_id == 0 for i in range(100, 140)) and got[0].kept
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_empty_table(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def brute_nearest(rows, queries, k):
    """(query, place) -> (vec_id, score) over all rows, in plain numpy."""
    found = {}
    for q, x in queries:
        scored = sorted((-float(np.dot(x, y)), i) for i, y in rows if i != q and len(y) == len(x))
        found |= {(q, place): (i, -s) for place, (s, i) in enumerate(scored[:k], 1)}
    return found


def nearest(spark, rows, queries, **options):
    schema = "vec_id long, embedding array<double>, score string, bucket int"  # columns with clashing names
    frames = [spark.createDataFrame([(i, x.tolist() if isinstance(x, np.ndarray) else x, "s", 1) for i, x in r], schema) for r in (rows, queries)]
    return neighbours.nearest_vectors(*frames, **options).collect()


@pytest.mark.parametrize("stretch", [0.0, 1.0])
def test_nearest_vectors(spark, monkeypatch, stretch):
    """Recall on vectors without structure, of one norm and of many; large buckets are cut into blocks."""
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 32)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 24))
    x *= (1 + stretch * rng.random((3000, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    x[100:500] = x[100]  # a large group of equal vectors
    rows = list(enumerate(x))
    want = brute_nearest(rows, rows[::20], 10)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest(spark, rows, rows[::20], k=10, recall=0.95)}
    assert len(got) == len(want) == 1500
    for (q, _), (i, score) in got.items():
        assert i != q and abs(score - float(np.dot(x[q], x[i]))) < 1e-12
    found, true = ({(q, i) for (q, _), (i, _) in side.items()} for side in (got, want))
    assert len(found & true) >= 0.93 * len(true)
    for q in range(100, 500, 20):  # ties go to the smaller id
        assert [got[q, place][0] for place in range(1, 11)] == [i for i in range(100, 112) if i != q][:10]


def test_nearest_of_odd_rows(spark):
    """Unsound vectors and null ids take no part, repeated rows count once, other lengths are not compared."""
    sound = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.1]), (4, [1.0, 0.0, 0.0])]
    odd = [(5, None), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, []), (None, [1.0, 0.0]), (10, [float("inf"), 1.0])]
    got = [tuple(r) for r in nearest(spark, sound + odd, sound + odd, k=5)]
    assert sorted(got) == [(1, 1, 2, 0.5), (1, 2, 3, -1.0), (2, 1, 1, 0.5), (2, 2, 3, -0.45), (3, 1, 2, -0.45), (3, 2, 1, -1.0)]
    assert nearest(spark, [], sound) == nearest(spark, sound, []) == nearest(spark, odd, odd) == []
