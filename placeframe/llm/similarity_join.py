"""Joining documents whose sets of word shingles are alike (Jaccard similarity).

Documents meet in tiles: those that share a rare shingle and lie in the same or in
neighbouring bands of set size. Each set has two bitmaps. A short one goes into the tiles
and holds the parity of its shingles by hash; each bit in which two of them differ stands for
a shingle that only one set has. The other is as wide as its band's sets need. Bits of it that
the other set's lacks bound the overlap from above again; only pairs that pass both have their
sorted shingles intersected.

Which shingles can bring a similar pair together follows from the prefix rule: in any
fixed order of all shingles, two sets with similarity t share one among the first
n - ceil(t * n) + 1 of each. The order puts the half of all shingles with the smaller hashes
first, and of these the rare ones, by exact counts over all sets. So a passage that many
documents share brings them together only where it makes up most of their text, at any size
of the corpus. Large groups of near copies would still make all pairs of their members. So tiles
first link their members to a few drawn ones, and only members of different components found
that way are then compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeframe.llm.common import columns_of, map_arrow, read_corpus_table, slices, space_words, staged
from placeframe.llm.components import relabelled

SHINGLE_WORDS = 5
PERCENT = 80  # least similarity of linked documents

SALTS = 16  # parts that the rows of one set of shingles are dealt to
ID_BITS = 22
PARITY_LONGS = 16  # 64-bit words of the bitmaps that are compared in tiles
DRAWS = 2  # rounds in which tiles link their members to a drawn one
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words; looking known ones up would take longer."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    words = space_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    values = word_hashes(words)
    runs = len(words) - size + 1
    total = np.zeros(runs, np.uint64)
    for i in range(size):
        total = (total ^ values[i:i + runs]) * MULTIPLIER
        total ^= total >> np.uint64(29)
    return np.unique(total)


def prefix_size(n: np.ndarray | int, percent: int):
    """How many of a set's first shingles must be compared: n - ceil(n * percent / 100) + 1."""
    return n - -(-n * percent // 100) + 1


def band(n: int) -> int:
    """Sets of one band differ in size by less than a factor of two."""
    return n.bit_length()


def bitmap(values: np.ndarray) -> bytes:
    """A bitmap of four bits for each element that the largest set of the band can have."""
    bits = np.zeros(4 << band(len(values)), bool)
    bits[(values & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def parity(values: np.ndarray) -> np.ndarray:
    """A short bitmap: whether an odd number of elements falls on each bit."""
    width = 64 * PARITY_LONGS
    odd = np.bincount((values & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view("<i8")


def most_common(a: bytes, n: int, b: bytes, m: int) -> int:
    """An upper bound on the common elements of two sets of n and m elements, from their bitmaps."""
    one, other = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    width, wide = 8 * len(a), 8 * len(b)
    while width != wide:
        if width > wide:
            width //= 2
            one = (one >> width) | (one & ((1 << width) - 1))
        else:
            wide //= 2
            other = (other >> wide) | (other & ((1 << wide) - 1))
    return min(n - (one & ~other).bit_count(), m - (other & ~one).bit_count())


def alike(common: int, n: int, m: int, percent: int) -> bool:
    return 100 * common >= percent * (n + m - common)


def lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """A column with an array of 64-bit integers in each row."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int64)))


def described(docs: DataFrame, percent: int) -> DataFrame:
    """(id, n, digest, bits, parity, keys) of each (id, text): set size, hash, bitmaps and the first shingles.

    These are all shingles of the smaller half of the hashes, which are not negative as signed numbers,
    and the next ones where fewer than the prefix rule needs lie there.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                values = shingles(text)
                first = max(int(np.searchsorted(values, np.uint64(1 << 63))), prefix_size(len(values), percent))
                rows.append((len(values), xxhash.xxh3_128_digest(values.tobytes()), bitmap(values), parity(values),
                             values[:first].view(np.int64)))
            n, digest, bits, odd, keys = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(bits, pa.binary()),
                 lists(odd), lists(keys)],
                ["id", "n", "digest", "bits", "parity", "keys"])

    kind = docs.schema["id"].dataType.simpleString()
    return map_arrow(docs, describe,
                     f"id {kind}, n bigint, digest binary, bits binary, parity array<bigint>, "
                     "keys array<bigint>")


def exact_copies(sets: DataFrame) -> DataFrame:
    """(a, b): every row b whose set another row has too, with the smallest id that has it.

    A set that very many rows have is dealt to several tasks.
    """
    first = (sets.groupBy("digest").agg(F.min("id").alias("a"), F.count("*").alias("copies")).where("copies > 1")
             .select("digest", "a", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = sets.select("digest", F.col("id").alias("b"), F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"))
    return salted.join(first, ["digest", "salt"]).where("a != b").select("a", "b")


def first_shared(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, key, rest, most): the shingles by which each set can meet others, the rarest first.

    ``rest`` is how many shingles a set has from this one on, ``most`` how many of them other sets may hold.
    """
    keys = (sets.select("id", F.explode("keys").alias("key"))
            .withColumn("sets", F.count("*").over(Window.partitionBy("key"))).where("sets > 1"))
    of_set = Window.partitionBy("id")
    # Shingles of one set only come first in the order, but bring nothing together.
    single = F.col("counted") - F.count(F.when(F.col("key") >= 0, 1)).over(of_set)
    in_order = of_set.orderBy(F.col("key") < 0, F.when(F.col("key") >= 0, F.col("sets")), "key")
    counted = sets.select("id", "n", F.size(F.filter("keys", lambda key: key >= 0)).alias("counted"))
    return (keys.join(counted, "id")
            .select("id", "n", "key", single.alias("single"), F.row_number().over(in_order).alias("place"))
            .select("id", "n", "key", (F.col("n") - F.col("single") - F.col("place") + 1).alias("rest"),
                    (F.col("n") - F.col("single")).alias("most"))
            .where(100 * F.col("rest") >= percent * F.col("n")))


def wanted_rows(docs: DataFrame, pairs: DataFrame,
                function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
                schema: str | StructType | None = None) -> DataFrame:
    """The (id, text) rows whose ids stand in the (a, b) ``pairs``, and few others, mapped by ``function``.

    Ids are matched by some bits of their hash, so that other texts need not be moved.
    """
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(1 << ID_BITS))
    wanted = np.zeros(1 << ID_BITS, bool)
    places = pairs.select(place("a").alias("p")).union(pairs.select(place("b").alias("p"))).distinct()
    wanted[places.toArrow()["p"].to_numpy()] = True
    held = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column(2).to_numpy()
                is_wanted = (held.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
                yield batch.select([0, 1]).filter(pa.array(is_wanted))
        return function(chosen())

    return map_arrow(docs.select("id", "text", place("id").alias("place")), read, schema or docs.select("id", "text").schema)


def sets_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(id, values) with the sorted shingles of the documents in ``pairs``, and of few others."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [shingles(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], ["id", "values"])

    kind = docs.schema["id"].dataType.simpleString()
    return wanted_rows(docs, pairs, read, f"id {kind}, values binary")


def verified(pairs: DataFrame, sizes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` that are alike: first by their bitmaps, then by their shingles."""
    def test(function):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                kept = [function(*row) for row in zip(*(c.to_pylist() for c in batch.columns[2:]))]
                yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
        return run

    def by_bits(a: bytes, n: int, b: bytes, m: int) -> bool:
        return alike(most_common(a, n, b, m), n, m, percent)

    def by_shingles(a: bytes, b: bytes) -> bool:
        one, other = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        return alike(len(np.intersect1d(one, other, assume_unique=True)), len(one), len(other), percent)

    def both_sides(pairs: DataFrame, table: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("id").alias(side), *[
                F.col(c).alias(f"{c} {side}") for c in table.columns if c != "id"]), side)
        return pairs.select("a", "b", *[f"{c} {s}" for s in ("a", "b") for c in table.columns if c != "id"])

    kind = pairs.select("a", "b").schema
    possible = staged(map_arrow(both_sides(pairs, sizes.select("id", "bits", "n")), test(by_bits), kind), "possible")
    return map_arrow(both_sides(possible, sets_of(docs, possible)), test(by_shingles), kind)


def similar_classes(docs: DataFrame, percent: int = PERCENT, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    Documents whose sets of five-word shingles have a Jaccard similarity of at least ``percent`` /
    100 are linked; ``component_id`` is the smallest id that links lead to, its own included. Texts of
    fewer than five words are one shingle. NULL and empty texts have none and are linked with nothing,
    as are rows with a NULL id, whose component is NULL. Ids are taken to be unique: rows that share
    an id share its links.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = staged(described(docs, percent), "sets")
    full = sets.where("n > 0 and id is not null")
    copies = staged(exact_copies(full), "copies")
    different = full.join(copies.select(F.col("b").alias("id")), "id", "left_anti")
    shared = staged(first_shared(different, percent), "shared")

    labels = relabelled(full.select("id", F.col("id").alias("label")).distinct(), copies)
    for draw in range(DRAWS + 1):
        members = shared.join(labels, "id")
        split = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
        shared = staged(shared.join(split.where("low < high").select("key"), "key"), "shared")
        members = shared.join(labels.join(full.select("id", "parity"), "id"), "id")
        pairs = staged(drawn_pairs(members, draw, percent) if draw < DRAWS else all_pairs(members, percent), "pairs")
        if not pairs.isEmpty():
            labels = relabelled(labels, verified(pairs, full, docs, percent))
    return sets.join(labels, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("label", "id").alias("component_id"))


def in_size(n, m, percent: int):
    """Whether sets of these sizes can be alike."""
    return (100 * F.least(n, m) >= percent * F.greatest(n, m))


def enough_left(rest, others_rest, n, m, percent: int):
    """Whether sets of n and m shingles can be alike if they have none in common before this one.

    ``rest`` counts a set's shingles from this one on. A similar pair passes at the first shingle that
    it shares, so nothing is lost; pairs that share a common passage and little else mostly fail.
    """
    return F.least(rest, others_rest) * (100 + percent) >= percent * (n + m)


def enough_shared(most, others_most, n, m, percent: int):
    """Whether sets of n and m shingles can be alike, given how many of each other sets may hold.

    ``most`` leaves out those that are known to be in no other set.
    """
    return F.least(most, others_most) * (100 + percent) >= percent * (n + m)


def few_differ(parity, others_parity, n, m, percent: int):
    """Whether sets of n and m shingles can be alike, given their short bitmaps.

    Each bit in which these differ stands for at least one shingle that only one of the sets has.
    """
    differ = sum(F.bit_count(parity[i].bitwiseXOR(others_parity[i])) for i in range(PARITY_LONGS))
    return (n + m - differ) * (100 + percent) >= 2 * percent * (n + m)


def drawn_pairs(members: DataFrame, draw: int, percent: int) -> DataFrame:
    """Each member with the one its tile draws, where both can be alike and aren't yet linked."""
    bands = members.withColumn("band", F.floor(F.log2("n") * 3 + draw / DRAWS))
    lot = F.xxhash64("id", F.lit(draw))
    drawn = bands.groupBy("key", "band").agg(F.min(F.struct(lot, "id", "n", "most", "label", "parity")).alias("d"))
    return (bands.join(drawn, ["key", "band"])
            .where((F.col("label") != F.col("d.label")) & in_size(F.col("n"), F.col("d.n"), percent)
                   & enough_shared(F.col("most"), F.col("d.most"), F.col("n"), F.col("d.n"), percent)
                   & few_differ(F.col("parity"), F.col("d.parity"), F.col("n"), F.col("d.n"), percent))
            .select(F.least("id", "d.id").alias("a"), F.greatest("id", "d.id").alias("b")).distinct())


def all_pairs(members: DataFrame, percent: int) -> DataFrame:
    """All pairs in a tile that can be alike and belong to different components."""
    width = np.log(100 / percent) if percent < 100 else 1.0
    one = members.withColumn("band", F.floor(F.log("n") / width))
    other = one.select("key", F.col("id").alias("b"), F.col("n").alias("m"), F.col("label").alias("other"),
                       F.col("rest").alias("others_rest"), F.col("most").alias("others_most"), F.col("parity").alias("others_parity"),
                       F.explode(F.array(F.col("band"), F.col("band") + 1, F.col("band") - 1)).alias("band"))
    return (one.join(other, ["key", "band"])
            .where((F.col("id") < F.col("b")) & (F.col("label") != F.col("other"))
                   & enough_left(F.col("rest"), F.col("others_rest"), F.col("n"), F.col("m"), percent)
                   & enough_shared(F.col("most"), F.col("others_most"), F.col("n"), F.col("m"), percent)
                   & few_differ(F.col("parity"), F.col("others_parity"), F.col("n"), F.col("m"), percent))
            .select(F.col("id").alias("a"), "b").distinct())


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return similar_classes(read_corpus_table(spark, folder, "documents"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each class of near copies.

    Documents with NULL or empty texts or NULL ids are like no other and stay.
    """
    classes = similar_classes(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(classes, "doc_id", "left_anti").select(*columns_of(docs))
