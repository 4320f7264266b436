"""Packing tokenized documents into training sequences of a fixed length.

The packer fills one sequence at a time by minimum bin slack: a subset-sum
dynamic programme over the available piece lengths, held as a bitset, finds the
fullest combination around the longest piece left. It works on the number of
pieces of each length, at most one entry per length however large the corpus
is, and uses a combination as often as those numbers allow. Pieces then find
their sequence by their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeframe.llm.common import map_arrow, read_corpus_table, slices, staged

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
CACHED_WORDS = 1_000_000

# How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

RANK_BITS = 44


def byte_characters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for each byte."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in kept}
    rest = [b for b in range(256) if b not in set(kept)]
    return table | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenIds:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    A space before a word starts a new token, so words are encoded one by one
    and remembered; texts with two spaces in a row are encoded whole.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        spec = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        of = byte_characters()
        ranks = {bytes(of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.special = set(special)
        self.words: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special=self.special)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        if "  " in text:
            return self.whole(text)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        first, *rest = text.split(" ")
        words = self.words
        for word in set(rest).difference(words):
            words[word] = self.whole(f" {word}")
        return self.whole(first) + b"".join([words[w] for w in rest])


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, *,
                 end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``. Only longer ones are cut, so that every
    piece but the first is full. ``nth`` numbers the pieces of one length within a task.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew for each task, as Python workers live on and would hold its memory during other jobs.
        ids_of, task = TokenIds(vocabulary.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            rows = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = ids_of(text or "") + end
                n = len(ids) // 4
                cut = [0, *range((n - 1) % capacity + 1, n, capacity), n]
                for piece, (a, b) in enumerate(zip(cut, cut[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((row, piece, a, b - a, zlib.crc32(part), seen[b - a],
                                 part if keep_ids else None))
                    seen[b - a] += 1
            row, piece, start, length, crc, nth, part = zip(*rows)
            out = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                   pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                   pa.array(crc, pa.int64()), pa.array([task] * len(rows), pa.int32()),
                   pa.array(nth, pa.int64())]
            names = ["id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            if keep_ids:
                out, names = [*out, pa.array(part, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(out, names)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), encode,
        f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
        + ", ids binary" * keep_ids)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths around the longest one that leaves least room free.

    Bit ``s`` of the bitset says whether some combination sums to ``s``. A length that is
    available n times enters as blocks of 1, 2, 4, ... of it.
    """
    longest = max(counts)
    room = capacity - longest
    mask, reach = (1 << (room + 1)) - 1, 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        block = 1
        while left > 0 and not reach >> room & 1:
            block = min(block, left)
            steps.append((length, block, reach))
            reach |= reach << (length * block) & mask
            left, block = left - block, 2 * block
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, block, before in reversed(steps):
        if not before >> total & 1:
            total -= length * block
            chosen[length] = chosen.get(length, 0) + block
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, first sequence, pieces of this
    length in each sequence, offset of the first of them), for runs of equally filled sequences."""
    counts = {k: n for k, n in counts.items() if n}
    used, sequence, runs = dict.fromkeys(counts, 0), 0, []
    while counts:
        chosen = fullest(counts, capacity)
        times = min(counts[k] // n for k, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            runs.append((length, used[length], sequence, n, offset))
            offset += n * length
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return runs


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, *,
         end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text",
         keep_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as possible.

    Returns one row per piece: the document's id, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (gapless from 0 in each sequence), with
    ``keep_ids`` also ``ids`` (little-endian unsigned 32-bit token ids).

    NULL and empty texts are one end token. Repeated rows and NULL ids are packed like any
    others. An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = staged(token_pieces(docs, vocabulary_path, capacity, end_id=end_id, id_col=id_col,
                                 text_col=text_col, keep_ids=keep_ids), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    # At most one row per length.
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = sorted(plan_sequences(counts, capacity))
    table = spark.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, 5).T)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, each, offsets = table.value
        starts = (lengths << RANK_BITS) + firsts
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = np.searchsorted(starts, (length << RANK_BITS) + rank, "right") - 1
            nth, within = np.divmod(rank - firsts[run], each[run])
            columns = {c: batch.column(c) for c in batch.schema.names if c != "rank"}
            yield pa.RecordBatch.from_pydict(columns | {
                "sequence_id": pa.array(sequences[run] + nth),
                "offset": pa.array(offsets[run] + within * length)})

    ranked = (pieces.join(before, ["length", "task"])
              .select("id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids,
                      (F.col("before") + F.col("nth")).alias("rank")))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(ranked, place,
                     f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
                     + ", ids binary" * keep_ids + ", sequence_id bigint, offset bigint"
                     ).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_corpus_table(spark, folder, "documents"),
                os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
