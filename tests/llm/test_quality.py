"""Quality scores on texts made up for the test."""

import random

from placeframe.llm.quality import fit, score_quality


def corpus(rng, n):
    words = [f"{a}{b}" for a in ["tion", "land", "er", "mo"] for b in ["la", "st", "", "ver", "ing"]]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(10, 100))]
        if i % 4 == 0:
            text = [w + rng.choice(["###", "$$$"]) if i % 8 else w.upper() + "!!" for w in text]
        rows.append((i, " ".join(text), int(i % 4 != 0)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = corpus(random.Random(3), 600)
    model = fit(spark.createDataFrame([r[1:] for r in rows[:400]], "text string, label int"))
    docs = spark.createDataFrame(rows[400:], "doc_id long, text string, quality_score int")
    right = sum((r.quality_score >= 0.5) == (r.doc_id % 4 != 0) for r in score_quality(docs, model).collect())
    assert right >= 196


def test_odd_rows_and_no_labels(spark):
    model = fit(spark.createDataFrame([], "text string, label int"))
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "word " * 30_000)], "doc_id long, text string")
    assert [r.quality_score for r in score_quality(docs, model).collect()] == [0.5] * 4
    assert score_quality(docs.limit(0), model).count() == 0
    one = fit(spark.createDataFrame([("a", 1), (None, 0), ("", 1)], "text string, label int"))
    assert all(0 <= r.quality_score <= 1 for r in score_quality(docs, one).collect())
