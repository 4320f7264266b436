"""Secret scanning. All credentials below are made up for the test."""

import os
import random
import re

from placeframe.llm.secrets import KINDS, RANKS_FILE, SecretFinder, find_secrets, load_encoding, mask_secrets

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
FORMS = [r"""(?P<n>password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<v>[A-Za-z0-9+/_.=-]+)""",
         r"AKIA[A-Z0-9]+", r"[0-9a-f]+"]


def by_hand(text):
    """The three written forms, each matched in full and filtered afterwards."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(FORMS[0], text, re.I | re.A) if len(m["v"]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer(FORMS[1], text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer(FORMS[2], text) if len(m[0]) >= 32]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def finder():
    with open(RANKS, "rb") as f:
        return SecretFinder(load_encoding(f.read()))


def test_written_forms_equal_a_plain_search():
    rng, find = random.Random(2), finder()
    parts = ["password", "Token", "API_KEY", "apikey", "ſecret", "=", ": ", '"', " ", "é", "AKIA", "ABCD1234",
             "0123456789abcdef", "deadbeef", "g", "short", "longenough", ".", "\n"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert [s for s in find(text) if s[0] != "random"] == by_hand(text), text


def test_random_strings_are_found_and_identifiers_are_not():
    find, rng = finder(), random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(50)]
    assert sum(find(f"use {k} now") == [("random", 4, 44)] for k in keys) >= 48
    for text in ["sha256: 9B74C9897BAC770FFC029102A200C5DE9B74C989", "9b74c989-7bac-770f-fc02-9102a200c5de",
                 "internationalization-of-words-2024", "2024-01-02_2024-02-03_0000", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa1"]:
        assert find(text) == [], text


def test_tables_with_odd_rows(spark):
    secret = 'x password = "hunter2hunter2" é'
    rows = [(1, secret, 31, "a"), (1, secret, 31, "a"), (2, None, None, None), (None, "", 0, "b"),
            (3, "plain " * 5000, 30000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, secrets string")
    found = find_secrets(docs, RANKS).collect()
    assert sorted(len(r.secrets) for r in found) == [0, 0, 0, 1, 1]
    out = mask_secrets(docs, RANKS).collect()
    assert len(out) == 5 and out[0].asDict().keys() == dict.fromkeys(docs.columns).keys()
    for r in out:
        if r.doc_id == 1:
            assert r.text == 'x [SECRET]" é' and r.n_chars == len(r.text) and r.secrets == "a"
    assert {tuple(r) for r in out if r.doc_id != 1} == {tuple(r) for r in rows[2:]}
    assert mask_secrets(docs.limit(0), RANKS).count() == 0


def test_random_strings_beside_very_many_secrets():
    find = finder()
    find.random("", [])
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    for _ in range(100):
        text = " ".join("".join(rng.choice(letters) for _ in range(24)) for _ in range(8))
        known = sorted((a, 0, a + rng.randint(1, 60)) for a in rng.choices(range(len(text)), k=rng.randint(0, 5)))
        alone = [s for s in find.random(text, []) if not any(a < s[2] and s[0] < b for a, _, b in known)]
        assert find.random(text, known) == alone
    line = "token=abcdefgh12345678 q7Xz9Kp2Vb4Tn8Lw3Rm6 "
    assert len(find(line * 20_000)) == 40_000


def test_columns_with_clashing_and_dotted_names(spark):
    docs = spark.createDataFrame([("password=hunter2hunter2", 1, 2)], "text string, Secrets int, `a.b` int")
    found = find_secrets(docs, RANKS)
    assert found.columns == ["text", "secrets", "a.b"] and len(found.first().secrets) == 1
    assert [tuple(r) for r in mask_secrets(docs, RANKS).collect()] == [("[SECRET]", 1, 2)]
