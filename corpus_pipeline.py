"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the labels and the benchmark, and
returns a DataFrame. All but the last return documents in the columns they came in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from placeframe.llm import decontamination, packing, quality, secrets, similarity_join
from placeframe.llm.common import read_corpus_table, staged


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))


STAGES = [
    ("quality", quality.good_documents),
    ("near_duplicates", similarity_join.one_of_each_class),
    ("decontamination", decontamination.uncontaminated_documents),
    ("secrets", secrets.documents_without_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents in ``folder``, each written to the checkpoint folder and read again."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
