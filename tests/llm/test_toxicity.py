"""Toxicity scores on small made-up samples, odd rows included."""

from __future__ import annotations

from qualm.llm import toxicity

SCHEMA = "text string, label int"


def fitted(spark, rows):
    return toxicity.train_toxicity(spark.createDataFrame(rows, SCHEMA))


def test_offending_sentences_are_found(spark):
    clean = [(f"The {a} is quiet today. People walk by the {a}.", 0) for a in ("lake", "park", "road", "hill") * 20]
    toxic = [(f"The {a} is quiet today. You are vile {b}. People walk.", 1) for a in ("lake", "park") for b in ("foo", "bar") * 5]
    model = fitted(spark, clean + toxic)
    docs = spark.createDataFrame([(1, "A fine day. You are vile foo! The lake."), (2, "The road is quiet.")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert got[1].score > 0.5 > got[2].score
    assert [(s.start, s.length) for s in got[1].sentences] == [(11, 18)]
    assert [r.doc_id for r in toxicity.drop_toxic(docs, model).collect()] == [2]


def test_samples_without_evidence(spark):
    """Rare words, one kind of label, no words at all and no rows: every text still gets a score."""
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, ""), (None, "x" * 100_000)], "doc_id long, text string")
    for rows in ([("a b", 1), ("c d", 0)], [("a b", 0)], [("a b", 1)], [("", 1), (None, 0)], []):
        scores = [r.score for r in toxicity.score_toxicity(docs, fitted(spark, rows)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_odd_rows(spark):
    """Repeated rows score alike; rows without text or id keep their place; other columns stay."""
    model = fitted(spark, [("you are vile", 1), ("a calm day", 0)] * 20)
    rows = [(1, "you are vile", 5), (1, "you are vile", 5), (None, "you are vile", None), (2, None, 1), (3, " \n", 1), (4, "a calm day", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    scores = [r.score for r in toxicity.score_toxicity(docs, model).collect()]
    assert scores[0] == scores[1] == scores[2] > 0.5 and scores[3] == scores[4] == 0
    assert toxicity.drop_toxic(docs, model).collect() == docs.where("coalesce(text, '') <> 'you are vile'").collect()
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
