"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(text, label) of at most ``rows`` documents labelled 0 or 1, drawn evenly by a hash of their id.

    Labels that are NULL or have a NULL id are left out; of repeated ids, the highest label counts.
    """
    chosen = (labels.where(F.col("label").isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(id_col).agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(rows))
    return (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
            .select("text", "label"))
