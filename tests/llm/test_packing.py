"""Packing: token ids against the tokenizer itself, and placement on random lengths."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np

from placeframe.llm.packing import VOCABULARY_FILE, TokenIds, pack, plan_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
ODD = ["", " ", "a", " a", "a ", "It's  two  spaces", "x\n\ny \n z\t q", "don't we'll 12 345 a1b2",
       "Ünïcode 漢字 😀 é   end", "<|endoftext|> and more", "a\r\nb", "tab\t\tx   ", "l" * 3000]


def ids_of(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids


def test_word_by_word_ids_equal_the_tokenizer():
    encode = TokenIds(open(VOCABULARY, encoding="utf-8").read())
    rng = random.Random(5)
    mixed = ["".join(rng.choice(["ab", " ", "\n", "9", "'s", ",", "é", "\t"]) for _ in range(30))
             for _ in range(200)]
    for text in ODD + mixed:
        assert np.frombuffer(encode(text), "<u4").tolist() == ids_of(text), repr(text)


def test_every_token_is_placed_once(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(1, "a", "y"), (None, "b c", "z"), (99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    out = pack(docs, VOCABULARY, 16, keep_ids=True).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in out:
        assert 0 < r.length <= 16 and len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        assert r.length == 16 or r.piece == 0
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append((r.piece, r.start, r.ids))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 16
    for i, text in enumerate(ODD):
        if i != 1:
            pieces = sorted(by_doc[i])
            assert b"".join(p[2] for p in pieces) == np.array([*ids_of(text), 0], "<u4").tobytes()
    assert len(by_doc[None]) == 1 and len(by_doc[99]) == 1
    assert len(by_sequence) <= -(-sum(r.length for r in out) // 16) + 1


def test_plans_fill_sequences():
    rng = random.Random(3)
    for capacity in (10, 97, 2048):
        counts = defaultdict(int)
        for _ in range(500):
            counts[min(capacity, int(rng.paretovariate(1) * capacity / 8) + 1)] += rng.randint(1, 50)
        bins = 0
        for length, first, sequence, n, offset in plan_sequences(dict(counts), capacity):
            assert offset + n * length <= capacity
            bins = max(bins, sequence + 1)
        need = -(-sum(k * n for k, n in counts.items()) // capacity)
        assert bins <= need * 1.01 + 400


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
