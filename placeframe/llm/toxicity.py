"""Scoring documents for toxic passages.

Labelled documents give each word a log-odds score of toxic against clean text,
drawn towards the words' overall use by a Dirichlet prior. A word counts once in
each setting (its two neighbours), or the many copies of one text would make all
of its words look toxic or clean. A document is then a
sequence of scores, mostly below zero, in which a linear scan finds every
maximal-scoring passage. How surprising such a passage is in clean text of the
same length follows an extreme-value distribution; the surprise of all passages
together, calibrated on the labelled documents, is the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeframe.llm.common import alnum_words, fold, map_arrow, read_corpus_table, slices
from placeframe.llm.training import labelled_sample

# The model is fitted on at most this many labelled documents and this many scored words.
TRAINING_ROWS = 20_000
LEXICON_WORDS = 50_000

PRIOR_SHARE = 0.01  # weight of the prior, as a share of all counted words
CAUTION = 1.5  # standard errors by which a word's log-odds are lowered
DRIFT = 0.3  # taken off every word, so that clean text scores below zero
FLOOR = -1.0  # lowest score of a word, and that of unknown words
TOXIC_SCORE = 0.7


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value parameters and the calibration of document scores."""

    scores: dict[bytes, float] = field(default_factory=dict)
    rate: float = 1.0  # lambda: decay of high passage scores in clean text
    slope: float = 0.0
    intercept: float = -4.0

    def passages(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """All maximal-scoring runs of words as (start, end, score), from left to right.

        Each run keeps the totals before and after it and the nearest earlier run that began at a
        lower total. A new positive word joins the runs back to such a one if that ended below the
        new total.
        """
        scores = self.scores
        total, runs = 0.0, []
        for i, word in enumerate(words):
            score = scores.get(word, FLOOR)
            if score <= 0:
                total += score
                continue
            start, before, total = i, total, total + score
            back = len(runs) - 1
            while True:
                while back >= 0 and runs[back][2] >= before:
                    back = runs[back][4]
                if back < 0 or runs[back][3] >= total:
                    break
                start, _, before, _, earlier = runs[back]
                del runs[back:]
                back = earlier
            runs.append((start, i + 1, before, total, back))
        return [(a, b, after - before) for a, b, before, after, _ in runs]

    def surprise(self, words: list[bytes]) -> tuple[float, list[tuple[int, int, float]]]:
        """Natural log of how unlikely clean text of this length is to hold these passages, and
        the passages that are significant by themselves."""
        if not words:
            return 0.0, []
        size = math.log(len(words) + 1)
        significant = [(a, b, s) for a, b, s in self.passages(words) if self.rate * s > size]
        return sum(self.rate * s - size for _, _, s in significant), significant

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * math.log1p(surprise)))))


def word_scores(counts: list[tuple[bytes, int, int]], toxic_words: int, clean_words: int) -> dict[bytes, float]:
    """Cautious log-odds of each word from its counts in toxic and in clean documents."""
    weight, scores = PRIOR_SHARE * (toxic_words + clean_words), {}
    for word, toxic, clean in counts:
        prior = PRIOR_SHARE * (toxic + clean)
        a, b = toxic + prior, clean + prior
        odds = (math.log(a / max(1e-9, toxic_words + weight - a))
                - math.log(b / max(1e-9, clean_words + weight - b)))
        scores[word] = max(FLOOR, odds - CAUTION * math.sqrt(1 / a + 1 / b) - DRIFT)
    return scores


def tail_rate(scores: dict[bytes, float], counts: list[tuple[bytes, int, int]], clean_words: int) -> float:
    """The positive solution of mean(exp(rate * score)) = 1 over the words of clean text."""
    known = sum(c for _, _, c in counts)
    weights = np.array([*(c for _, _, c in counts), max(0, clean_words - known)], float)
    values = np.array([*(scores[w] for w, _, _ in counts), FLOOR])
    weights /= max(1.0, weights.sum())
    if not (values[weights > 0] > 0).any():
        return 1.0
    low, high = 0.0, 1.0
    while (weights * np.exp(high * values)).sum() < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (weights * np.exp(middle * values)).sum() < 1 else (low, middle)
    return max(high, 1e-3)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression, lightly drawn to zero."""
    design, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        w -= np.linalg.solve(hessian, design.T @ (p - y) + 0.1 * w)
    return float(max(w[0], 0.0)), float(w[1])


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit the model on (text, label) rows; label 1 is toxic. Without both labels, all score low."""
    def settings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen = set()
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = alnum_words(text)
                seen.update(zip(words, [b"", *words], [*words[1:], b""], [label] * len(words)))
            word, left, right, label = zip(*seen) if seen else ([], [], [], [])
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(word, pa.binary()), "left": pa.array(left, pa.binary()),
                "right": pa.array(right, pa.binary()), "label": pa.array(label, pa.int32())})

    counts = (map_arrow(labelled, settings, "word binary, left binary, right binary, label int")
              .select("word", F.xxhash64("left", "right").alias("setting"), "label").distinct()
              .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).persist())
    total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic_words, clean_words = total[0] or 0, total[1] or 0
    if not toxic_words or not clean_words:
        return ToxicityModel()
    top = (counts.where("toxic + clean >= 3").orderBy(F.desc(F.col("toxic") + F.col("clean")), "word")
           .limit(LEXICON_WORDS).collect())
    counts.unpersist()
    table = [(bytes(r.word), r.toxic, r.clean) for r in top]
    scores = word_scores(table, toxic_words, clean_words)
    model = ToxicityModel(scores, tail_rate(scores, table, clean_words))
    seen = score_texts(labelled, model).select("surprise", "label").toPandas()
    model.slope, model.intercept = fit_logistic(np.log1p(seen.surprise.to_numpy(float)),
                                                seen.label.to_numpy(float))
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``surprise``, ``toxicity`` (0 to 1) and ``toxic_passages`` (words from ``start`` to
    ``end``, exclusive, with their score) to each document; columns of these names are replaced.

    NULL and empty texts hold no passages and score as clean text without any.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("surprise", "toxicity", "toxic_passages")
    at = docs.columns.index(text_col)
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in slices(batches):
            found = [model.surprise(alnum_words(t)) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.float64()),
                 pa.array([model.probability(f[0]) for f in found], pa.float64()),
                 pa.array([[{"start": a, "end": b, "score": s} for a, b, s in f[1]] for f in found],
                          pa.list_(passage))],
                [*batch.schema.names, "surprise", "toxicity", "toxic_passages"])

    added = T.StructType.fromDDL("surprise double, toxicity double, "
                                 "toxic_passages array<struct<start:int,end:int,score:double>>")
    return map_arrow(docs, run, T.StructType(docs.schema.fields + added.fields))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labelled documents."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = fold("doc_id", 3) == 1
    model = fit(labelled_sample(docs, labels.where(~held_out), TRAINING_ROWS))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxic_passages")
