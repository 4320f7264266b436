"""Whitening embeddings: their strongest independent directions, each with variance one.

The covariance is summed up in the tasks and meets on the driver as one matrix, whose size depends
on the length of the vectors alone. Its eigenvectors are found by contour integration
(:mod:`placeframe.llm.feast`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeframe.llm.common import map_arrow, read_corpus_table
from placeframe.llm.feast import largest

COMPONENTS = 32

# How the registered query turns entries into whole numbers.
SCALE, OFFSET = 64, 1_000_000


@dataclass
class Whitening:
    """What was learned: the number and sums of the vectors, and one column of ``axes`` for each
    component with variance, strongest first. ``explained`` are shares of the whole variance, and
    ``identity_error`` says how far the covariance of the whitened vectors is from the identity."""

    n: int
    sums: list
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors without their mean, which is taken off in two steps to keep small digits."""
        whole = [round(s / self.n) for s in self.sums]
        return vectors - whole - np.array([float(s - w * self.n) for s, w in zip(self.sums, whole)]) / self.n


def is_finite(entry: Column) -> Column:
    value = entry.cast("double")
    return F.coalesce(~F.isnan(value) & (F.abs(value) < float("inf")), F.lit(False))


def usable(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not NULL and holds neither NULL nor NaN nor infinite entries."""
    return df.where(F.forall(column, is_finite))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def covariance(vectors: DataFrame, model: Whitening, axes: np.ndarray) -> np.ndarray:
    """The covariance of the centred vectors along ``axes``, with divisor n.

    Every task sums up its own matrix; the matrices are then added row by row.
    """
    def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                seen = model.centred(as_matrix(batch.column(0))) @ axes
                total = total + seen.T @ seen
        yield from rows(dict(enumerate(np.atleast_2d(total))) if np.ndim(total) else {})

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch.column(0).to_pylist(), as_matrix(batch.column(1))):
                totals[row] = totals.get(row, 0) + values
        yield from rows(totals)

    def rows(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))],
                ["row", "sums"])

    schema = "row int, sums array<double>"
    total = map_arrow(map_arrow(vectors, gathered, schema).repartition("row"), added, schema).collect()
    return np.array([r.sums for r in sorted(total)]) / model.n


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn the strongest ``components`` directions from all usable vectors; None without any.

    Vectors must agree in length; if they don't, those of the most frequent length count (of the
    greatest among equally frequent ones). Directions without variance are left out.
    """
    sums = (usable(vectors, column).select(F.size(column).alias("length"), F.posexplode(column).alias("place", "value"))
            .groupBy("length", "place").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")).collect())
    if not sums:
        return None
    n, length = max((r.n, r.length) for r in sums)
    totals = [r.total for r in sorted((r for r in sums if r.length == length), key=lambda r: r.place)]
    model = Whitening(n, totals, np.zeros((length, 0)), np.zeros(0), 0.0)
    fitted = of_length(vectors, column, length).select(F.col(column).cast("array<double>").alias("vector"))
    spread = covariance(fitted, model, np.eye(length))
    values, found = largest((spread + spread.T) / 2, components)
    kept = values > 1e-14 * length * values[0]
    if kept.any():
        model.axes = found[:, kept] / np.sqrt(values[kept])
        model.explained = values[kept] / np.trace(spread)
        model.identity_error = float(np.abs(covariance(fitted, model, model.axes) - np.eye(kept.sum())).max())
    return model


def of_length(vectors: DataFrame, column: str, length: int) -> DataFrame:
    return usable(vectors, column).where(F.size(column) == length)


def whiten(vectors: DataFrame, column: str, model: Whitening | None, into: str = "whitened") -> DataFrame:
    """``vectors`` with the array ``into``: one number for each component of the model.

    Rows whose vector is NULL, holds a NULL, NaN or infinite entry, or has another length than the
    model's are left out. Repeated rows are kept. A column called ``into`` is replaced.
    """
    empty = F.array().cast("array<double>")
    if model is None:
        return vectors.withColumn(into, empty).limit(0)

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = model.centred(as_matrix(batch.column(batch.num_columns - 1))) @ model.axes
                offsets = pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))], batch.schema.names)

    rows = of_length(vectors, column, len(model.sums))
    kept = [F.col(f"`{c}`") for c in vectors.columns if c.lower() != into.lower()]
    rows = rows.select(*kept, F.col(column).cast("array<double>").alias(into))
    return map_arrow(rows, projected, rows.schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 32 strongest components, with how far each lies from the mean.

    Entries become whole numbers first, so sums and deviations are exact; a deviation that does
    not fit 64 bits is NULL.
    """
    number = F.transform("embedding", lambda c: F.when(
        is_finite(c), F.floor(SCALE * c.cast("double")) + F.lit(OFFSET)))
    vectors = read_corpus_table(spark, folder, "embeddings").select("vec_id", number.alias("x"))
    model = fit_whitening(vectors, "x")
    n = F.lit(model.n if model else 0).cast("bigint")
    sums = F.array(*(F.lit(s).cast("bigint") for s in (model.sums if model else [])))
    squares = F.zip_with("x", sums, lambda x, s: F.try_multiply(
        F.try_subtract(F.try_multiply(n, x), s), F.try_subtract(F.try_multiply(n, x), s)))
    deviation = F.aggregate(squares, F.lit(0).cast("bigint"), F.try_add)
    shares = F.array(*(F.lit(float(e)) for e in (model.explained if model else [])))
    return (whiten(vectors.withColumn("deviation", deviation), "x", model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.element_at(shares, F.col("place") + 1).alias("explained"),
                    F.lit(model.identity_error if model else 0.0).alias("identity_error")))
