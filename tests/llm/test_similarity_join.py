"""Classes of near copies against comparing all pairs, on texts made up for the test."""

import random

import numpy as np
import pytest

from placeframe.llm.common import space_words
from placeframe.llm.components import connected
from placeframe.llm.similarity_join import bitmap, first_shared, most_common, parity, similar_classes


def by_hand(rows, percent):
    sets = {}
    for i, text in rows:
        w = space_words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def corpus(rng):
    """Near copies on both sides of the limit, chains of them, copies, and a passage shared by many."""
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(30)]
    texts = [[word() for _ in range(rng.randint(0, 150))] for _ in range(40)]
    for _ in range(160):
        text = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 2, 3, 4, 6])):
            if text:
                text[rng.randrange(len(text))] = word()
        if rng.random() < 0.2:
            at = rng.randint(0, len(text))
            text[at:at] = passage
        texts.append(text)
    return [(i * 3, " ".join(t).title()) for i, t in enumerate(texts)] + [(-5, None), (-4, ""), (-3, ""), (-2, "a b"), (-1, "A  b")]


@pytest.mark.parametrize("draws", [0, 2])
def test_classes_equal_comparing_all_pairs(spark, monkeypatch, draws):
    monkeypatch.setattr("placeframe.llm.similarity_join.DRAWS", draws)
    rows = corpus(random.Random(draws))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, id string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_classes(docs.repartition(3)).collect()}
    assert got == by_hand(rows, 80)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "x " * 30_000)]
    got = sorted((r.doc_id or 0, r.component_id) for r in similar_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, None), (0, None), (2, 2), (3, 3), (3, 3)]
    assert similar_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bitmaps_bound_the_overlap():
    import numpy as np

    rng = np.random.default_rng(1)
    for _ in range(200):
        pool = rng.integers(0, 2**63, 400, dtype=np.uint64)
        a, b = (np.unique(rng.choice(pool, rng.integers(1, 300))) for _ in range(2))
        assert most_common(bitmap(a), len(a), bitmap(b), len(b)) >= len(np.intersect1d(a, b))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 260)] + [(300, 301), (301, 300), (5, 5)]
    got = {r.id: r.label for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(101)}, **{i: 200 for i in range(200, 260)}, 300: 300, 301: 300}


def test_short_bitmaps_differ_in_no_more_bits_than_the_sets_in_elements():
    rng = np.random.default_rng(5)
    for size in (0, 1, 90, 4000):
        one = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        other = np.unique(np.concatenate([one[size // 3:], rng.integers(0, 1 << 63, size // 4, np.uint64)]))
        differ = sum(int(x).bit_count() for x in (parity(one) ^ parity(other)).view(np.uint64))
        assert differ <= len(np.setxor1d(one, other))
        assert not (parity(one) ^ parity(one)).any()


def test_shingles_are_counted_where_they_meet(spark, capsys):
    sets = spark.createDataFrame([(1, 4, [5, 6, 7, -8]), (2, 4, [5, 6, 7, -8]), (3, 1, [6])], "id long, n long, keys array<long>")
    shared = first_shared(sets, 80)
    assert {(r.id, r.key) for r in shared.collect()} == {(1, 5), (2, 5), (3, 6)}
    shared.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(key") == 1
