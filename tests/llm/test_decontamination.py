"""Benchmark passages found in and removed from small made-up texts."""

import random

from placeframe.llm.common import alnum_words
from placeframe.llm.decontamination import find_passages, remove_passages


def by_hand(text, items, window):
    """Hit words and items, by comparing every window with every place in the text."""
    words = alnum_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        w = alnum_words(item_text)
        size = min(window, len(w))
        for a in range(len(w) - size + 1 if w else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == w[a:a + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item) if item is not None else "")
    return len(words), sorted(hit), sorted(found)


def longest_by_hand(text, items):
    """The most words in a row that the text shares with an item."""
    runs = lambda words: {tuple(words[a:b]) for a in range(len(words)) for b in range(a + 1, min(len(words), a + 12) + 1)}
    shared = runs(alnum_words(text)) & {r for _, item in items for r in runs(alnum_words(item))}
    return max(map(len, shared), default=0)


def random_rows(seed):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(["a", "b", "C", "dé"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 4, 5, 8, 12]))) for i in range(100, 112)]
    items += [(7, None), (8, ""), (9, " - "), (None, text(6)), (100, items[0][1])]
    docs = [(i, text(rng.randint(0, 40)), "kept") for i in range(60)]
    docs += [(900, None, None), (901, "", "x"), (None, docs[3][1], "y"), (4, docs[4][1], "z")]
    return docs, items


def test_passages_equal_a_search_by_hand(spark):
    for seed, block_words in ((1, 250_000), (2, 10)):
        docs, items = random_rows(seed)
        frame = spark.createDataFrame(docs, "doc_id long, text string, passages string")
        bench = spark.createDataFrame(items, "item_id long, text string")
        rows = find_passages(frame, bench, 4, block_words=block_words).collect()
        assert len(rows) == len(docs)
        texts = {(r.doc_id, r.text): r.passages for r in rows}
        for doc_id, text, _ in docs:
            p = texts[doc_id, text]
            hit = [w for s in p.spans for w in range(s.start, s.end)]
            assert (p.n_words, hit, p["items"]) == by_hand(text, items, 4)
            assert p.n_hit == len(hit)
            assert p.longest == longest_by_hand(text, items)


def test_longest_run_does_not_depend_on_blocks(spark):
    """No document has a whole window of an item."""
    items = [(i, " ".join(f"w{i}x{k}" for k in range(8))) for i in range(12)]
    docs = [(i, " ".join(f"w{i}x{k}" for k in range(3))) for i in range(12)]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string"), 4, block_words=100)
    assert {(r.passages.n_hit, r.passages.longest) for r in found.collect()} == {(0, 3)}


def test_removal_cuts_passages_and_drops_covered_documents(spark):
    item = "one two three four five six"
    docs = [(1, f"Start here, {item.title()}! And then the end follows.", 50, "a"),
            (2, item, 27, "b"), (3, "nothing  of it", 14, None), (4, None, None, "d")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_chars long, p string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = {r.doc_id: r for r in remove_passages(frame, bench, 4).collect()}
    assert sorted(rows) == [1, 3, 4]
    assert rows[1].text == "Start here, ! And then the end follows."
    assert rows[1].n_chars == len(rows[1].text)
    assert tuple(rows[3]) == docs[2] and tuple(rows[4]) == docs[3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, bench).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_passages(one, bench).first().passages.n_words == 2


def test_columns_with_clashing_and_dotted_names(spark):
    docs = spark.createDataFrame([("one two three four", 1, 2)], "text string, Passages int, `a.b` int")
    items = spark.createDataFrame([("x", "two three"), ("y", "four")], "item_id string, text string")
    for block_words in (1, 1000):
        found = find_passages(docs, items, block_words=block_words)
        assert found.columns == ["text", "a.b", "passages"] and found.first().passages.n_hit == 3
    assert [tuple(r) for r in remove_passages(docs, items, max_coverage=1.0).collect()] == [("one ", 1, 2)]
