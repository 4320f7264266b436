"""Toxicity scores on texts made up for the test, and the passage scan against brute force."""

import random

from placeframe.llm.toxicity import ToxicityModel, fit, score_texts
from placeframe.llm.training import labelled_sample


def maximal_by_hand(scores, offset=0):
    """The best run of scores (shortest, leftmost), then the same left and right of it."""
    best = max(((sum(scores[a:b]), a - b, -a, b) for a in range(len(scores))
                for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = -best[2], best[3]
    return (maximal_by_hand(scores[:a], offset) + [(a + offset, b + offset, best[0])]
            + maximal_by_hand(scores[b:], offset + b))


def test_passages_are_all_maximal_runs():
    rng = random.Random(1)
    for _ in range(400):
        scores = [rng.randint(-4096, 4096) / 1024 for _ in range(rng.randint(0, 14))]
        model = ToxicityModel({str(i).encode(): s for i, s in enumerate(scores)})
        assert model.passages([str(i).encode() for i in range(len(scores))]) == maximal_by_hand(scores)


def corpus(rng, n):
    plain = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 120))]
        if i % 5 == 0:
            for _ in range(6):
                words.insert(rng.randrange(len(words)), rng.choice(["blockhead", "nitwit"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(7)
    rows = corpus(rng, 600)
    model = fit(spark.createDataFrame([r[1:] for r in rows[:400]], "text string, label int"))
    docs = spark.createDataFrame(rows[400:], "doc_id long, text string, toxicity int")
    right = sum((r.toxicity >= 0.7) == (r.doc_id % 5 == 0) for r in score_texts(docs, model).collect())
    assert right >= 196


def test_odd_rows_and_missing_labels(spark):
    odd = [(1, None), (1, None), (None, ""), (2, "word " * 30_000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0), (9, 1)], "doc_id long, label int")
    sample = labelled_sample(docs, labels, 10)
    assert [tuple(r) for r in sample.collect()] == [(None, 1), (None, 1)]
    assert all(0 <= r.toxicity < 0.7 for r in score_texts(docs, fit(sample)).collect())
    assert score_texts(docs.limit(0), ToxicityModel()).count() == 0
