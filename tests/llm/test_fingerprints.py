"""Fingerprints against comparisons by hand, on texts made up for the test."""

import hashlib
import random

from placeframe.llm.fingerprints import add_fingerprints, changed_paragraphs, compare_with_edits, fingerprint, likeness


def random_text(rng, lines):
    return "\n".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randint(1, 40))) for _ in range(lines))


def test_edits_are_located():
    rng = random.Random(1)
    for _ in range(100):
        lines = random_text(rng, 30).split("\n")
        at = rng.randrange(30)
        edited = [*lines[:at], lines[at] + " more", *lines[at + 1:]]
        a, b = fingerprint("\n".join(lines)), fingerprint("\n".join(edited))
        assert a != b and changed_paragraphs(a, b) == [at]
        assert 0.9 < likeness(a, b) < 1 and likeness(a, a) == 1
        assert likeness(a, fingerprint(random_text(rng, 30))) < 0.1


def test_every_text_has_its_own_fingerprint():
    texts = ["", " ", "a", "a ", "a\n", "\na", "a\n\n", "a b", "a  b", "a\tb", "a\r\nb", "b a", "é", "a.", "a/"]
    assert len({fingerprint(t) for t in texts}) == len(texts)
    assert fingerprint(None) == fingerprint("")


def test_documents_follow_each_other_by_falling_id(spark):
    rng = random.Random(2)
    for ids in ([7], [], list(range(-40, 60)), [5, 5, 2**60, 2**60 + 1, 3, None]):
        rows = [(i, rng.choice([None, "", random_text(rng, 3), "é" * 5]), "x") for i in ids]
        docs = spark.createDataFrame(rows, "doc_id long, text string, span string").repartition(3)
        order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
        want = []
        for row, after in zip(order, order[1:] + order[:1]):
            text, after = row[1] or "", after[1] or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            want.append((row[0], len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(text),
                         fingerprint(edited), likeness(fingerprint(text), fingerprint(after))))
        got = [(r.doc_id, r.n_chars, r.edited_sha256, r.fingerprint, r.edited_fingerprint, r.near_next)
               for r in compare_with_edits(docs).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_a_column_is_added(spark):
    docs = spark.createDataFrame([(1, "a", "old"), (2, None, "old")], "doc_id long, text string, fingerprint string")
    rows = {r.doc_id: r.fingerprint for r in add_fingerprints(docs).collect()}
    assert rows == {1: fingerprint("a"), 2: fingerprint("")}
