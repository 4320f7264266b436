"""Byte-level BPE encoding and decoding by prefix dynamic programming.

The tokens of every prefix of a word end in one certain token, so a table of these last tokens,
one for each byte, is enough: the last token of a longer prefix is the one token ending there that
byte-pair merging keeps apart from the last token before it. Tables can be continued when bytes
are added, and after a change only the entries near it are found anew.
"""

from __future__ import annotations

import base64
import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from placeframe.llm.common import map_arrow, read_corpus_table, slices

RANKS_FILE = "byte_bpe_50k.tiktoken"

# How the vocabulary's texts are split into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries a worker remembers before it starts again.
REMEMBERED = 400_000

# Later than any rank.
NEVER = 1 << 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tokens by rank; a lower rank merges earlier."""

    loaded: dict[int, Vocabulary] = {}

    def __init__(self, ranks: dict[bytes, int], words: str = WORDS):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.words = regex.compile(words)
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (len(token), rank))
        self.endings.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.known = WordIds(self)

    @classmethod
    def of_worker(cls, ranks: dict[bytes, int], words: str) -> Vocabulary:
        """One instance per Python worker, kept with what it remembers for later tasks."""
        key = zlib.crc32(repr((len(ranks), words, list(ranks)[-1])).encode())
        if key not in cls.loaded:
            cls.loaded[key] = cls(ranks, words)
        return cls.loaded[key]

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts that merge last when a token is made from its bytes."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                raise ValueError(f"no merges lead to the token {token!r}")
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (1) edge of a token while it is made: each part with
        the rank of the merge that ends it."""
        part, until, found = self.tokens[token], NEVER, []
        while True:
            found.append((part, until))
            if len(part) == 1:
                return found
            part, until = self.halves(part)[side], self.ranks[part]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbours as they are; ``left`` is -1 at the start.

        They don't stay if a part at the right edge of one and a part at the left edge of the other
        make a token whose turn comes before either part is used up. Of equal merges the leftmost
        comes first.
        """
        if left < 0:
            return True
        for token, side in ((left, 1), (right, 0)):
            if (token, side) not in self.edges:
                self.edges[token, side] = self.edge(token, side)
        ranks = self.ranks
        for a, end_a in self.edges[left, 1]:
            for b, end_b in self.edges[right, 0]:
                rank = ranks.get(a + b)
                if rank is not None and rank < end_a and rank <= end_b:
                    return False
        return True

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.known.__getitem__, self.words.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of token ids; ids that the vocabulary lacks stand for nothing."""
        return b"".join([self.tokens.get(i, b"") for i in np.frombuffer(ids, "<u4").tolist()])

    def append(self, ids: bytes, added: str) -> bytes:
        """The ids of a text with ``added`` at its end, from the ids of the text.

        Only the last word and what follows it are encoded again.
        """
        numbers = np.frombuffer(ids, "<u4")
        start = len(numbers)
        while start > 0:
            start -= 1
            token = self.tokens[int(numbers[start])]
            if len(token) > 1 and token[0] == 32 and token[1] < 128 and not token[1:2].isspace() and token[1] > 31:
                break
        tail = self.decode(numbers[start:].tobytes()).decode()
        return numbers[:start].tobytes() + self.encode(tail + added)


class WordIds(dict):
    """Remembered ids of words; others are encoded when they are asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else Prefixes(self.vocabulary, data).ids()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(data) < 100:
            self[word] = packed
        return packed


class Prefixes:
    """The last token of every prefix of one word."""

    def __init__(self, vocabulary: Vocabulary, word: bytes = b""):
        self.vocabulary = vocabulary
        self.word = b""
        self.last = [-1]
        self.append(word)

    def append(self, added: bytes) -> None:
        """Continue the table; entries so far stay as they are."""
        known = len(self.word)
        self.word += added
        self.last += [-1] * len(added)
        self._fill(known, len(self.word))

    def _fill(self, known: int, until: int) -> None:
        """Find the entries beyond ``known`` bytes, up to ``until``."""
        vocabulary, last = self.vocabulary, self.last
        apart, start = vocabulary.apart, max(0, known - vocabulary.longest)
        found = known - start
        near = last[start:until + 1] if start else last
        for end, (length, token) in vocabulary.endings.iter(self.word[start:until].decode("latin-1")):
            if end < found:
                continue
            pair = near[end + 1 - length], token
            fits = apart.get(pair)
            if fits is None:
                if len(apart) >= REMEMBERED:
                    apart.clear()
                fits = apart[pair] = vocabulary.stay_apart(*pair)
            if fits:
                found = end + 1
                near[found] = token
        if start:
            last[start:until + 1] = near

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of bytes ``start`` to ``end``.

        Entries behind the change are found anew only until as many as the longest token has bytes
        are as they were; all later ones follow from these.
        """
        old, shift = self.last, start + len(new) - end
        self.word = self.word[:start] + new + self.word[end:]
        self.last = old[:start + 1] + [-1] * len(new) + old[end + 1:]
        at, step = start, self.vocabulary.longest
        while at < len(self.word):
            until = min(len(self.word), max(at, start + len(new)) + step)
            self._fill(at, until)
            if until - at >= step and at >= start + len(new) and self.last[at + 1:until + 1] == old[at + 1 - shift:until + 1 - shift]:
                break
            at = until

    def ids(self) -> list[int]:
        """The tokens of the whole word, read from its end."""
        out, end = [], len(self.word)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


def with_vocabulary(df: DataFrame, ranks_path: str, words: str, columns: list[str], schema: StructType,
                    convert: Callable[..., bytes]) -> DataFrame:
    """``df`` with its last column made anew by ``convert(vocabulary, *values of columns)``."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    places = [df.columns.index(c) for c in columns]

    def converted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.of_worker(ranks.value, words)
        for batch in slices(batches):
            rows = zip(*(batch.column(i).to_pylist() for i in places))
            made = pa.array([convert(vocabulary, *row) for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], schema.names)

    return map_arrow(df, converted, schema)


def last_as_binary(df: DataFrame, name: str) -> StructType:
    return StructType([*df.schema.fields[:-1], StructField(name, BinaryType())])


def encode(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text",
           words: str = WORDS) -> DataFrame:
    """The documents' id column and ``ids``: token ids as little-endian unsigned 32-bit numbers.

    ``ranks_path`` names a file of base64 tokens and ranks, and ``words`` is the pattern whose matches
    are encoded one by one. Special tokens written in a text are ordinary text. NULL texts count
    as empty and have no ids. Repeated rows and NULL ids of documents stay.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("ids"))
    return with_vocabulary(texts, ranks_path, words, ["ids"], last_as_binary(texts, "ids"),
                           lambda vocabulary, text: vocabulary.encode(text or ""))


def decode(tokens: DataFrame, ranks_path: str, *, ids_col: str = "ids", words: str = WORDS) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes of the text, in place of its ids; NULL counts as no ids."""
    rest = [F.col(f"`{c}`") for c in tokens.columns if c != ids_col]
    ids = tokens.select(*rest, F.col(ids_col).alias("decoded"))
    return with_vocabulary(ids, ranks_path, words, ["decoded"], last_as_binary(ids, "decoded"),
                           lambda vocabulary, packed: vocabulary.decode(packed or b""))


def append(tokens: DataFrame, ranks_path: str, *, added_col: str = "added", ids_col: str = "ids",
           words: str = WORDS) -> DataFrame:
    """``tokens`` with the ids of each text after ``added_col`` was written at its end.

    Equals encoding the whole texts, but only the last word and the added text are encoded.
    """
    rest = [F.col(f"`{c}`") for c in tokens.columns if c != ids_col]
    ids = tokens.select(*rest, F.col(ids_col).alias("ids"))
    return with_vocabulary(ids, ranks_path, words, ["ids", added_col], last_as_binary(ids, "ids"),
                           lambda vocabulary, packed, added: vocabulary.append(packed or b"", added or ""))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again: the number of tokens and digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokens = encode(read_corpus_table(spark, folder, "documents"), path).select(
        "doc_id", F.expr("CAST(length(ids) / 4 AS BIGINT)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(tokens, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
