"""Document fingerprints that show equality, likeness and the place of edits.

A fingerprint is a Merkle tree. Its leaves are runs of about eight words, cut after
words picked by their checksum, so that an edit moves no cuts elsewhere. Leaves make
up paragraphs (lines), paragraphs make up sections, and sections the root. Equal
roots mean equal texts; where roots differ, the branches that differ lead to the edit.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeframe.llm.common import map_arrow, read_corpus_table, slices

LEAF_WORDS = 8  # average words in a leaf
SECTION_PARAGRAPHS = 8  # average paragraphs in a section without blank lines
CODE_CHARS = 6  # characters that write a leaf
GROUPS_PER_TASK = 4

SEPARATORS = re.compile("[/.]")


def leaves(paragraph: str) -> list[bytes]:
    """128-bit hashes of the runs of words that make up a paragraph."""
    words = paragraph.encode().split(b" ")
    cuts = [i for i, w in enumerate(words, 1) if not crc32(w) % LEAF_WORDS]
    if not cuts or cuts[-1] < len(words):
        cuts.append(len(words))
    return [xxhash.xxh3_128_digest(b" ".join(words[a:b])) for a, b in zip([0, *cuts], cuts)]


def fingerprint(text: str | None) -> str:
    """``root:tree``: the root in hexadecimal, then the leaves in order as six characters each, with
    ``.`` between paragraphs and ``/`` between sections. NULL counts as the empty text."""
    sections: list[list[str]] = [[]]
    root, section = hashlib.blake2b(digest_size=16), hashlib.blake2b(digest_size=16)
    for paragraph in (text or "").split("\n"):
        hashes = leaves(paragraph)
        digest = xxhash.xxh3_128_digest(b"".join(hashes))
        section.update(digest)
        sections[-1].append("".join([base64.b64encode(h[:4], b"-_")[:CODE_CHARS].decode() for h in hashes]))
        if not paragraph or digest[0] % SECTION_PARAGRAPHS == 0:
            root.update(section.digest())
            section = hashlib.blake2b(digest_size=16)
            sections.append([])
    root.update(section.digest())
    return f"{root.hexdigest()}:" + "/".join([".".join(s) for s in sections])


def leaf_codes(mark: str) -> Counter:
    tree = SEPARATORS.sub("", mark.partition(":")[2])
    return Counter([tree[i:i + CODE_CHARS] for i in range(0, len(tree), CODE_CHARS)])


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common: 1 for equal texts, 0 for unlike ones."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    one, other = leaf_codes(a), leaf_codes(b)
    return 2 * (one & other).total() / (one.total() + other.total())


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Numbers of the paragraphs of ``a`` that do not stand in ``b``; equal sections are skipped whole."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return []
    sections = b.partition(":")[2].split("/")
    known, held, at, changed = set(sections), set(".".join(sections).split(".")), 0, []
    for section in a.partition(":")[2].split("/"):
        paragraphs = section.split(".") if section else []
        if section not in known:
            changed += [at + i for i, p in enumerate(paragraphs) if p not in held]
        at += len(paragraphs)
    return changed


def add_fingerprints(docs: DataFrame, into: str = "fingerprint", text_col: str = "text") -> DataFrame:
    """Add the fingerprint of each text; a column named ``into`` is replaced."""
    docs = docs.drop(into)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = pa.array([fingerprint(t) for t in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, marks], [*batch.schema.names, into])

    return map_arrow(docs, run, docs.select("*", F.lit("").alias(into)).schema)


def in_id_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(span, copy, id, text) rows, sorted within partitions, in which every document is followed by
    the one with the next lower id, and the lowest by the highest.

    Ids are cut into spans at quantiles. Each span ends with a copy of the document that comes after
    it, so spans can be read apart. NULL ids come last; equal ids follow the order of their texts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2**63)).alias("at"))
    spans = GROUPS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(rows.approxQuantile("at", [i / spans for i in range(1, spans)], 0.2 / spans)))

    bounds = np.array(bounds, float)

    @F.pandas_udf("int")
    def span_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, at.to_numpy(float), "right"))

    # One row per span.
    ends = sorted((r.span, r.high) for r in
                  rows.groupBy(span_of("at").alias("span")).agg(F.max("at").alias("high")).collect())
    if not ends:
        return rows.select(F.lit(0).alias("span"), F.lit(0).alias("copy"), "id", "at", "text")
    # The highest id of a span follows the lowest of the span above; that of the highest follows the lowest of all.
    table = spark.createDataFrame(
        [(high, ends[(i + 1) % len(ends)][0]) for i, (_, high) in enumerate(ends)], "at bigint, after int")
    copies = F.when(F.col("after").isNotNull(), F.array(F.struct(F.col("after").alias("span"), F.lit(1).alias("copy"))))
    return (rows.join(F.broadcast(table), "at", "left")
            .select("id", "at", "text", F.explode(F.concat(
                F.array(F.struct(span_of("at").alias("span"), F.lit(0).alias("copy"))),
                F.coalesce(copies, F.array().cast("array<struct<span:int,copy:int>>")))).alias("to"))
            .select("to.span", "to.copy", "id", "at", "text")
            .repartition("span").sortWithinPartitions("span", "copy", F.desc("at"), "text"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, an edited form of it and the document after it, and compare them.

    The edit replaces the last half of a text by as much of the start of the next document, in
    falling order of ids. NULL texts count as empty; a single document is followed by itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches):
            found = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("span", "copy", "id", "text"))):
                span, copy, key, text = row[0], row[1], row[2], row[3] or ""
                mark = fingerprint(text)
                if held and held[0] == span and not held[1]:
                    found.append(compared(*held[2:], text, mark))
                held = span, copy, key, text, mark
            names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*found), [
                        batch.schema.field("id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2])], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(in_id_order(docs, id_col, text_col), run,
                     f"id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("id", id_col)


def compared(key, text: str, mark: str, after: str, after_mark: str) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + after[:half]
    edited_mark = fingerprint(edited)
    return (key, len(text), hashlib.sha256(edited.encode()).hexdigest(), mark, edited_mark,
            likeness(mark, edited_mark), likeness(mark, after_mark))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited forms of them, with their likeness."""
    return compare_with_edits(read_corpus_table(spark, folder, "documents"))
