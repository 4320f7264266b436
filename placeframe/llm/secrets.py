"""Finding passwords, keys and other secrets in texts.

Three written forms are matched by pattern: assignments to a secret's name, access
key ids and long hexadecimal strings. Strings without a telling form are found by
token efficiency: a subword vocabulary spells words and names with few tokens, but
a random string with many, so few characters per token expose it. Strings that
only look random are known by their form and left out: digests named as such,
UUIDs, addresses, dates and numbers.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeframe.llm.common import columns_of, map_arrow, read_corpus_table, slices, unused_name

RANKS_FILE = "byte_bpe_50k.tiktoken"
MIN_RANDOM_CHARS = 20
MAX_CHARS_PER_TOKEN = 2.2
MASK = "[SECRET]"

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
MIN_ASSIGNED_CHARS = 8

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_RANDOM_CHARS)
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Forms of identifiers that look random but open nothing.
IDENTIFIER = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUID
    r"|[0-9+/_=-]+"  # numbers, dates and rules
    r"|[A-Za-z]*([/_-][A-Za-z]*)+"  # paths and names of several words
)
# What stands before a string that is a digest or a revision.
DIGEST_NAME = re.compile(r"(md5|sha-?\d+|sha\d*sum|digest|checksum|etag|commit|revision|integrity)\W{0,4}$",
                         re.IGNORECASE | re.ASCII)


def load_encoding(ranks: bytes):
    """The tiktoken encoding of a rank file's contents."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


class SecretFinder:
    """Secrets of one text as (kind, start, end) in code points, end exclusive."""

    def __init__(self, encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN):
        self.encoding, self.limit = encoding, max_chars_per_token

    def patterned(self, text: str) -> list[tuple[int, int, int]]:
        """Matches of the three written forms, as (start, number of the kind, end), sorted."""
        found = []
        lower = text.lower()
        if any(name in lower for name in ASSIGN_NAMES):
            found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
                      if len(m[2]) >= MIN_ASSIGNED_CHARS]
        if "AKIA" in text:
            found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        return sorted(found)

    def random(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Strings that the vocabulary spells poorly, outside the spans already known."""
        found = []
        starts = [a for a, _, _ in known]
        ends = list(accumulate((b for _, _, b in known), max))  # the furthest end up to each start
        for m in CANDIDATE.finditer(text):
            string = m[0]
            if not re.search("[0-9]", string) or not re.search("[A-Za-z]", string):
                continue
            if IDENTIFIER.fullmatch(string) or DIGEST_NAME.search(text, max(0, m.start() - 16), m.start()):
                continue
            before = bisect_left(starts, m.end())
            if before and ends[before - 1] > m.start():
                continue
            if len(string) <= self.limit * len(self.encoding.encode_ordinary(string)):
                found.append((m.start(), 3, m.end()))
        return found

    def __call__(self, text: str | None) -> list[tuple[str, int, int]]:
        known = self.patterned(text or "")
        return [(KINDS[k], a, b) for a, k, b in sorted(known + self.random(text or "", known))]


def scan_texts(docs: DataFrame, ranks_path: str, function, into: str, kind: pa.DataType, ddl: str,
               text_col: str, **options) -> DataFrame:
    """``docs`` with ``function(finder, text)`` as column ``into``, replacing one of that name in any case."""
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    at = docs.columns.index(text_col)
    place = next((i for i, name in enumerate(docs.columns) if name.lower() == into.lower()), len(docs.columns))
    replaced = lambda columns, column: [*columns[:place], column, *columns[place + 1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(load_encoding(ranks.value), **options)
        for batch in slices(batches):
            column = pa.array([function(finder, t) for t in batch.column(at).to_pylist()], kind)
            yield pa.RecordBatch.from_arrays(replaced(batch.columns, column), replaced(batch.schema.names, into))

    field = T.StructField(into, T.StructType.fromDDL(f"x {ddl}")["x"].dataType)
    return map_arrow(docs, run, T.StructType(replaced(docs.schema.fields, field)))


def find_secrets(docs: DataFrame, ranks_path: str, *, text_col: str = "text", into: str = "secrets",
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Add the secrets of each text: an array of (kind, start, end), by start, in code points.

    Kinds are ``assign``, ``access``, ``hex`` and, for strings of at least 20 characters that the
    vocabulary spells with at most ``max_chars_per_token`` characters a token, ``random``. NULL and
    empty texts have none. A column already named ``into``, in any case, is replaced, all others stay.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return scan_texts(
        docs, ranks_path, lambda finder, text: [{"kind": k, "start": a, "end": b} for k, a, b in finder(text)],
        into, kind, "array<struct<kind:string,start:int,end:int>>", text_col,
        max_chars_per_token=max_chars_per_token)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every secret replaced; overlapping ones become one mask."""
    kept, at = [], 0
    for _, a, b in spans:
        if a >= at:
            kept += [text[at:a], MASK]
        at = max(at, b)
    return "".join([*kept, text[at:]])


def mask_secrets(docs: DataFrame, ranks_path: str, *, text_col: str = "text",
                 length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with every secret in the texts replaced by ``[SECRET]``.

    No document is dropped; NULL and empty texts and those without secrets stay as they are. ``length_col``, where the
    table has it, is set to the new length of a changed text.
    """
    def mask(finder: SecretFinder, text: str | None) -> str | None:
        return masked(text, spans) if (spans := finder(text)) else None

    into = unused_name(docs, "masked")
    out = scan_texts(docs, ranks_path, mask, into, pa.string(), "string", text_col)
    new = F.col(into)
    if length_col in docs.columns:
        length = F.length(new).cast(docs.schema[length_col].dataType)
        out = out.withColumn(length_col, F.when(new.isNotNull(), length).otherwise(F.col(length_col)))
    return out.withColumn(text_col, F.coalesce(new, F.col(text_col))).select(*columns_of(docs))


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The number and places of secrets in each document."""
    found = find_secrets(read_corpus_table(spark, folder, "documents").select("doc_id", "text"), ranks_file())
    by_form = F.filter("secrets", lambda s: s.kind != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint")
    written = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(written(by_form), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with the secrets in their texts masked."""
    return mask_secrets(docs, ranks_file())
