"""Byte-level BPE by prefix tables, held against the tiktoken library."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from placeframe.llm.byte_pairs import (
    RANKS_FILE, WORDS, Prefixes, Vocabulary, append, decode, document_tokens, encode, read_ranks)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
PIECES = ["the quick ", "abc", "  \n\t", "'s've", "éß中文", "12", " .,;!?", "aaaa", "　 ", "<|endoftext|>", "\x1c"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_ranks(PATH))


@pytest.fixture(scope="module")
def library(vocabulary):
    encoding = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=vocabulary.ranks, special_tokens={})

    def ids(text):
        numbers = encoding.encode_ordinary(text)
        return struct.pack(f"<{len(numbers)}I", *numbers)
    return ids


def made_up(rng, most):
    return "".join(rng.choice(rng.choice(PIECES)) for _ in range(rng.randrange(most)))


def test_equals_the_library(vocabulary, library):
    rng = random.Random(1)
    for text in [made_up(rng, 60) for _ in range(3000)] + ["", "a" * 20_000, "ab" * 9000, " " * 5000, "é" * 3000]:
        assert vocabulary.encode(text) == library(text)
        assert vocabulary.decode(library(text)) == text.encode()


def test_appended_texts(vocabulary, library):
    rng = random.Random(2)
    for _ in range(2000):
        text, added = made_up(rng, 30), made_up(rng, 6)
        assert vocabulary.append(library(text), added) == library(text + added)


def test_tables_after_changes(vocabulary):
    rng = random.Random(3)
    for _ in range(500):
        word = "".join(rng.choices("abcdeinrstABC", k=rng.randrange(600))).encode()
        start = rng.randrange(len(word) + 1)
        end = min(len(word), start + rng.randrange(5))
        new = b"ing"[:rng.randrange(4)]
        table = Prefixes(vocabulary, word)
        table.replace(start, end, new)
        assert table.last == Prefixes(vocabulary, word[:start] + new + word[end:]).last
        table.append(b"ed")
        assert table.ids() == Prefixes(vocabulary, table.word).ids()


def test_tables_of_documents(spark, library, tmp_path):
    texts = [None, "", "Good morning", "Good morning", "naïve <|endoftext|>", "x" * 3000]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id bigint, text string, `a.b` string")
    tokens = encode(docs, PATH)
    assert [r.ids for r in sorted(tokens.collect())] == [library(t or "") for t in texts]
    assert [r.decoded for r in sorted(decode(tokens, PATH).collect())] == [(t or "").encode() for t in texts]
    longer = append(tokens.selectExpr("doc_id", "ids", "'s end' AS `added`"), PATH)
    assert {r.doc_id: r.ids for r in longer.collect()} == {i: library((t or "") + "s end") for i, t in enumerate(texts)}
    assert encode(docs.limit(0), PATH).collect() == []
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert sorted(map(tuple, document_tokens(spark, str(tmp_path)).collect())) == [
        (i, len(library(t or "")) // 4, sha(library(t or "")), sha((t or "").encode())) for i, t in enumerate(texts)]
