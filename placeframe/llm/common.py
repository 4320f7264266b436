"""Shared pieces of the text operators: reading tables, folds, words and staging."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeframe.session import scratch_path, ship_package

# Letters and digits stay (A-Z in lower case), as do all bytes of non-ASCII characters;
# every other ASCII byte separates words.
ALNUM_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

# Texts and sets of shingles are long, and a task holds several batches at once: in Spark, on the way and in Python.
BATCH_ROWS = 1024


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of a table, whatever characters their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer than the name of any column."""
    return name + "_" * max(map(len, df.columns))


def alnum_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and non-ASCII characters, A-Z in lower case, as UTF-8."""
    return (text or "").encode().translate(ALNUM_WORDS).split()


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space (space and 0x09-0x0D), A-Z in lower case, as UTF-8."""
    return (text or "").encode().lower().split()


def fold(key: str, folds: int) -> Column:
    """``crc32`` of the key as text, modulo ``folds``; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def limit_batches(spark: SparkSession) -> None:
    """Have Spark hand at most ``BATCH_ROWS`` rows at a time to Python; a smaller setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def map_arrow(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors, on batches of few rows.

    ``mapInArrow`` cannot find columns with a dot in their name, so these travel under other names.
    """
    ship_package(df.sparkSession)
    limit_batches(df.sparkSession)
    names = df.columns
    if not any("." in name for name in names):
        return df.mapInArrow(function, schema)

    def renamed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(batch.rename_columns(names) for batch in batches)

    return df.toDF(*(f"column{i}" for i in range(len(names)))).mapInArrow(renamed, schema)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Batches cut into slices of few rows, so that only those are held as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
