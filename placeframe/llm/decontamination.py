"""Finding and removing benchmark passages in training texts.

The words of all benchmark items form one generalised suffix automaton. Reading
a document word by word, the automaton always holds the longest run of words,
ending at the current one, that occurs in some item. Wherever that run covers a
whole window of an item, the window's words are marked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeframe.llm.common import alnum_words, columns_of, map_arrow, read_corpus_table, slices, unused_name

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
BLOCK_WORDS = 250_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NEVER = 1 << 60

SPANS = "array<struct<start:int,end:int>>"
PASSAGES = f"n_words bigint, n_hit bigint, spans {SPANS}, items array<string>, longest int"


class SuffixAutomaton:
    """Generalised suffix automaton over word sequences, with the items' windows marked.

    A state stands for word runs that end at the same places in the items. ``marks`` gives, by
    state, the lengths of marked runs there and the items that hold them; ``need`` gives the
    shortest matched length at which a state or one of its suffixes has a marked run.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.marks: dict[int, dict[int, set[str]]] = {}
        for item, words in items:
            self._mark(item, words, min(window, len(words)))
        self.need = [NEVER] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            own = min(self.marks.get(state, {NEVER: 0}))
            self.need[state] = min(own, self.need[self.link[state]]) if state else own

    def _state(self, length: int, link: int, follow: dict[bytes, int]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of the parent's longest run plus ``word``, split off if it shares one."""
        child = self.next[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def _mark(self, item: str, words: list[bytes], size: int) -> None:
        state = matched = 0
        for word in words:
            state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if matched >= size:
                self.marks.setdefault(state, {}).setdefault(size, set()).add(item)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str], int]:
        """Marked word spans (merged, end exclusive), their items and the longest run matched."""
        follow, link, length, need = self.next, self.link, self.length, self.need
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = longest = 0
        for i, word in enumerate(words):
            to = follow[state].get(word)
            if to is None:
                while state and to is None:
                    state = link[state]
                    to = follow[state].get(word)
                if to is None:
                    matched = 0
                    continue
                matched = length[state]
            state = to
            matched += 1
            if matched > longest:
                longest = matched
            if matched >= need[state]:
                size = self._found(state, matched, items)
                start = i + 1 - size
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, items, longest

    def _found(self, state: int, matched: int, items: set[str]) -> int:
        """Collect the items whose marked runs end here; return the longest such run."""
        longest = 0
        while state and self.need[state] <= matched:
            for size, held in self.marks.get(state, {}).items():
                if size <= matched:
                    items |= held
                    longest = max(longest, size)
            state = self.link[state]
        return longest


def item_blocks(items: DataFrame, item_col: str, text_col: str, block_words: int) -> Iterator[list]:
    """Items with words, in blocks of about ``block_words`` words, each small enough to broadcast."""
    size = F.length(F.coalesce(F.col(text_col), F.lit("")))
    chars = items.agg(F.sum(size)).first()[0] or 0
    blocks = chars // (2 * block_words) + 1
    for block in range(blocks):
        rows = (items.select(F.col(item_col).cast("string"), text_col)
                .where(F.pmod(F.xxhash64(item_col, text_col), F.lit(blocks)) == block).toLocalIterator())
        found = [(r[0] if r[0] is not None else "", words) for r in rows if (words := alnum_words(r[1]))]
        if found:
            yield found


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, *,
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  into: str = "passages", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to each document the benchmark passages in it, as one struct column named ``into``.

    Its fields: ``n_words``; ``spans``, the words inside any occurrence of a window of ``window``
    consecutive item words (an item with fewer words is one window), as merged ranges of word
    numbers, end exclusive; ``n_hit``, the number of those words; ``items``, the ids of the items
    found, sorted as text; ``longest``, the longest run of words shared with any item.

    NULL and empty texts have no words and no hits; items without words are never found; an item
    with a NULL id counts under the empty text. A column already named ``into``, in any case, is replaced.
    Benchmarks of more than about ``block_words`` words are searched in blocks, one automaton of
    bounded size at a time; what the blocks find is then merged by text.
    """
    columns = [c for c, name in zip(columns_of(docs), docs.columns) if name.lower() != into.lower()]
    blocks = item_blocks(items, item_col, item_text_col, block_words)
    first = next(blocks, [])
    found = scanned(docs.select(*columns), text_col, first, window, into)
    more = [scanned(docs.select(F.col(text_col).alias("text")).distinct(), "text", block, window, "p")
            .where("p.longest > 0") for block in blocks]
    if not more:
        return found
    rest = more[0]
    for part in more[1:]:
        rest = rest.union(part)
    rest = rest.groupBy(F.md5("text").alias(f"{into} text")).agg(
        F.flatten(F.collect_list("p.spans")).alias(f"{into} spans"),
        F.flatten(F.collect_list("p.items")).alias(f"{into} items"), F.max("p.longest").alias(f"{into} longest"))
    joined = found.join(rest, F.md5(F.col(text_col)) == rest[f"{into} text"], "left")

    none = F.array()
    spans = F.array_sort(F.concat(F.col(into).spans, F.coalesce(f"{into} spans", none.cast(SPANS))))
    # Sorted spans, joined from left to right where they overlap or touch.
    spans = F.aggregate(spans, none.cast(SPANS), lambda done, s: F.when(
        (F.size(done) > 0) & (s.start <= F.element_at(done, -1).end),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1).start.alias("start"),
            F.greatest(s.end, F.element_at(done, -1).end).alias("end"))))).otherwise(
        F.concat(done, F.array(s))))
    held = F.array_sort(F.array_distinct(F.concat(
        F.col(into)["items"], F.coalesce(f"{into} items", none.cast("array<string>")))))
    return joined.withColumn(f"{into} spans", spans).select(*columns, F.struct(
        F.col(into).n_words.alias("n_words"),
        F.aggregate(f"{into} spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start).alias("n_hit"),
        F.col(f"{into} spans").alias("spans"), held.alias("items"),
        F.greatest(F.col(into).longest, f"{into} longest").alias("longest")).alias(into))


def scanned(docs: DataFrame, text_col: str, block: list, window: int, into: str) -> DataFrame:
    """``docs`` with the struct of ``find_passages`` for one block of items."""
    automaton = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(block, window))
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                      ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                      ("items", pa.list_(pa.string())), ("longest", pa.int32())])

    def scan(text: str | None) -> dict:
        words = alnum_words(text)
        spans, items, longest = automaton.value.scan(words)
        return {"n_words": len(words), "n_hit": sum(b - a for a, b in spans),
                "spans": [{"start": a, "end": b} for a, b in spans],
                "items": sorted(items), "longest": longest}

    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            passages = pa.array([scan(t) for t in batch.column(at).to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, passages], [*batch.schema.names, into])

    schema = docs.schema.fields + [T.StructField(into, T.StructType.fromDDL(PASSAGES))]
    return map_arrow(docs, run, T.StructType(schema))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and what stands between them."""
    words = list(WORD.finditer(text))
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at:words[a].start()])
        at = words[b - 1].end()
    return "".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                    max_coverage: float = MAX_COVERAGE, *, text_col: str = "text",
                    length_col: str | None = "n_chars", **options) -> DataFrame:
    """Documents without benchmark passages, in the columns of ``docs``.

    The spans that ``find_passages`` finds are cut out of the texts. A document of whose words more
    than ``max_coverage`` lie in them is dropped whole. ``length_col``, where the table has it, is
    set to the new length of a changed text. Documents without passages stay as they are.
    """
    into = unused_name(docs, "passages")
    found = find_passages(docs, items, window, text_col=text_col, into=into, **options)
    kept = found.where(F.col(into).n_hit <= max_coverage * F.col(into).n_words)
    at = kept.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = pc.struct_field(batch.column(into), "spans").to_pylist()
            texts = batch.column(at).to_pylist()
            for i, found in enumerate(spans):
                if found:
                    texts[i] = cut_words(texts[i], [(s["start"], s["end"]) for s in found])
            yield batch.set_column(at, text_col, pa.array(texts, pa.string()))

    out = map_arrow(kept, cut, kept.schema)
    if length_col in docs.columns:
        length = F.length(text_col).cast(docs.schema[length_col].dataType)
        out = out.withColumn(length_col, F.when(F.col(into).n_hit > 0, length).otherwise(F.col(length_col)))
    return out.select(*columns_of(docs))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document's text stands in the benchmark, and in which items."""
    found = find_passages(read_corpus_table(spark, folder, "documents").select("doc_id", "text"),
                          read_corpus_table(spark, folder, "benchmark"))
    p = F.col("passages")
    return found.select(
        "doc_id", p.n_words.alias("n_words"), p.n_hit.alias("n_hit"),
        F.size(p["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", p["items"]), 256).alias("items_sha256"),
        (p.n_hit > 0).alias("contaminated"), p.spans.alias("spans"), p.longest.alias("longest"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the passages of the benchmark table in ``folder``."""
    return remove_passages(docs, read_corpus_table(spark, folder, "benchmark"))

