"""Classifying documents by quality.

Words get vectors by random indexing: every word owns a few random places with a
sign, and a word's vector sums those of the words found next to it. Words outside
the vocabulary share the vector of their shape (capitals, digits, length), and so do
words that repeat the one before them. The mean
vector of a document's words feeds a two-layer network, whose outputs a temperature
turns into calibrated probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeframe.llm.common import columns_of, fold, map_arrow, read_corpus_table, slices, staged, unused_name
from placeframe.llm.training import labelled_sample

# The classifier is fitted on at most this many labelled documents.
TRAINING_ROWS = 20_000
TRAINING_TASKS = 16
VOCABULARY_WORDS = 10_000

DIMENSIONS = 64
PLACES = 4  # signed places that each word owns
REACH = 2  # words to either side that count as neighbours
HIDDEN = 32
EPOCHS = 40
KEPT_SCORE = 0.5

WORD = re.compile(r"[^\W_]+|[^\w\s]+|_+")
SHAPES = ["aa", "Aa", "AA", "a", "A", "9", "mixed", "mark", "marks", "again"]


def shape(word: str) -> str:
    """The class of a word that has no vector of its own."""
    if word.isalpha():
        if len(word) == 1:
            return "A" if word.isupper() else "a"
        return "AA" if word.isupper() else "Aa" if word[0].isupper() else "aa"
    if word.isdigit():
        return "9"
    return "mixed" if word[0].isalnum() else "mark" if len(word) == 1 else "marks"


class Vocabulary(dict):
    """Number of each word; unknown words get that of their shape."""

    def __init__(self, words: list[str]):
        super().__init__((w, i + len(SHAPES)) for i, w in enumerate(words))
        self.shapes = {s: i for i, s in enumerate(SHAPES)}

    def __missing__(self, word: str) -> int:
        return self.shapes[shape(word)]

    def __reduce__(self):
        return Vocabulary, (list(self),)

    def numbers(self, text: str | None) -> np.ndarray:
        words = WORD.findall(text or "")
        numbers = np.array(list(map(self.__getitem__, words)), np.int64)
        numbers[1:][np.fromiter(map(eq, words[1:], words), bool, max(0, len(words) - 1))] = self.shapes["again"]
        return numbers


def owned_places(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The random places and signs of each word, drawn from its checksum."""
    drawn = [np.random.default_rng(zlib.crc32(w.encode())) for w in [*(f"\n{s}" for s in SHAPES), *words]]
    return (np.stack([r.choice(DIMENSIONS, PLACES, replace=False) for r in drawn]),
            np.stack([r.choice([-1.0, 1.0], PLACES) for r in drawn]))


def neighbour_sums(texts: Iterator[np.ndarray], places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """For each word, the sum of what its neighbours own."""
    size = len(places) * DIMENSIONS
    total = np.zeros(size)
    for numbers in texts:
        for gap in range(1, REACH + 1):
            for word, other in ((numbers[:-gap], numbers[gap:]), (numbers[gap:], numbers[:-gap])):
                at = (word[:, None] * DIMENSIONS + places[other]).ravel()
                np.add.at(total, at, signs[other].ravel())
    return total.reshape(-1, DIMENSIONS)


@dataclass
class QualityModel:
    vocabulary: Vocabulary
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def pooled(self, text: str | None) -> np.ndarray:
        """Mean word vector; zero for texts without words."""
        numbers = self.vocabulary.numbers(text)
        if not len(numbers):
            return np.zeros(DIMENSIONS)
        which, counts = np.unique(numbers, return_counts=True)
        return counts @ self.vectors[which] / len(numbers)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        outputs = forward((pooled - self.centre) / self.spread, self.layers)[1]
        return 1 / (1 + np.exp(-np.clip(outputs / self.temperature, -30, 30)))


def forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    a, b, c, d = layers
    hidden = np.tanh(x @ a + b)
    return hidden, (hidden @ c + d)[:, 0]


def train(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """A two-layer network fitted to 0/1 labels with Adam on shuffled batches."""
    rng = np.random.default_rng(0)
    layers = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, 1 / np.sqrt(HIDDEN), (HIDDEN, 1)), np.zeros(1)]
    mean, square, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            hidden, out = forward(x[rows], layers)
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y[rows])[:, None] / len(rows)
            back = error @ layers[2].T * (1 - hidden**2)
            slopes = [x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * layers[i]
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                layers[i] = layers[i] - 0.003 * (mean[i] / (1 - 0.9**step)) / (
                    np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def best_temperature(outputs: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    def loss(t: float) -> float:
        return float(np.logaddexp(0, np.where(y > 0, -1, 1) * outputs / t).mean())

    return min(np.geomspace(0.25, 10, 60), key=loss) if len(y) else 1.0


def fit(labelled: DataFrame) -> QualityModel:
    """Fit the model on (text, label) rows; a fifth of them, by text, sets the temperature.

    Without any rows, every document scores one half.
    """
    sample = staged(labelled.repartition(TRAINING_TASKS), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                counts.update(set(WORD.findall(text or "")))
        if counts:
            yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts)), "n": pa.array(list(counts.values()))})

    words = [r.word for r in map_arrow(sample, count, "word string, n bigint").groupBy("word")
             .agg(F.sum("n").alias("n")).where("n >= 5").orderBy(F.desc("n"), "word")
             .limit(VOCABULARY_WORDS).collect()]
    vocabulary = Vocabulary(words)
    places, signs = owned_places(words)
    held = labelled.sparkSession.sparkContext.broadcast((vocabulary, places, signs))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, places, signs = held.value
        texts = (vocabulary.numbers(t) for b in slices(batches) for t in b.column("text").to_pylist())
        total = neighbour_sums(texts, places, signs).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    # One matrix of fixed size from each of the few tasks.
    vectors = np.zeros((len(places), DIMENSIONS))
    for row in map_arrow(sample, sums, "sums binary").toLocalIterator():
        vectors += np.frombuffer(row.sums, np.float32).reshape(vectors.shape)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    np.put_along_axis(vectors, places, np.take_along_axis(vectors, places, 1) + signs / np.sqrt(PLACES), 1)

    model = QualityModel(vocabulary, vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS),
                         [np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1.0)
    pooled = pooled_vectors(sample.withColumn("part", F.crc32(F.coalesce("text", F.lit(""))) % 5), model)
    rows = pooled.select("pooled", "label", "part").toPandas()
    if rows.empty:
        return model
    x, y = np.stack(rows.pooled), rows.label.to_numpy(float)
    model.centre, model.spread = x.mean(0), x.std(0) + 1e-3
    x, back = (x - model.centre) / model.spread, rows.part.to_numpy() == 0
    if not back.all():
        model.layers = train(x[~back], y[~back])
        model.temperature = best_temperature(forward(x[back], model.layers)[1], y[back])
    return model


def with_column(docs: DataFrame, name: str, kind: str, function, text_col: str = "text") -> DataFrame:
    """``docs`` with ``function(texts)`` as column ``name``, which replaces one of that name."""
    docs = docs.drop(name)
    at = docs.columns.index(text_col)
    schema = T.StructType(docs.schema.fields + T.StructType.fromDDL(f"`{name}` {kind}").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, function(batch.column(at).to_pylist())],
                                             [*batch.schema.names, name])

    return map_arrow(docs, run, schema)


def pooled_vectors(docs: DataFrame, model: QualityModel) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(model)
    return with_column(docs, "pooled", "array<double>", lambda texts: pa.array(
        [held.value.pooled(t) for t in texts], pa.list_(pa.float64())))


def score_quality(docs: DataFrame, model: QualityModel, into: str = "quality_score",
                  text_col: str = "text") -> DataFrame:
    """Add each document's probability of good quality; a column named ``into`` is replaced.

    NULL and empty texts score as a text whose mean word vector is zero.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    return with_column(docs, into, "double", lambda texts: pa.array(
        held.value.probabilities(np.stack([held.value.pooled(t) for t in texts])), pa.float64()), text_col)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learned from the documents whose id's fold, of three, is not the held-out one."""
    labels = labels.select("doc_id", F.col("quality").alias("label")).where(fold("doc_id", 3) != 1)
    return fit(labelled_sample(docs, labels, TRAINING_ROWS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labelled documents."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_corpus_table(spark, folder, "labels"))
    return score_quality(docs, model, "score").select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= KEPT_SCORE).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject. NULL and empty texts are judged like others."""
    model = fit_on_labels(docs, read_corpus_table(spark, folder, "labels"))
    into = unused_name(docs, "quality")
    return score_quality(docs, model, into).where(F.col(into) >= KEPT_SCORE).select(*columns_of(docs))
