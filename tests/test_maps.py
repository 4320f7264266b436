"""Last-wins maps: short arrays (pairwise) and long arrays (sorted) agree."""

import random

from pyspark.sql import functions as F

from placeframe.functions.maps import (PAIRWISE_MAX, add_last_wins_maps, last_entries,
                                       last_of_sorted, sorted_by_key)


def expected(entries):
    out = {}
    for k, v in entries:
        out.pop(k, None)
        out[k] = v
    return out


def test_short_and_long_arrays(spark):
    rng = random.Random(7)
    rows = []
    for i, n in enumerate([0, 1, 3, PAIRWISE_MAX, PAIRWISE_MAX + 1, 200, 1000]):
        rows.append((i, [(f"k{rng.randrange(max(1, n // 3))}", f"v{j}") for j in range(n)]))
    df = spark.createDataFrame(rows, "id int, e array<struct<key:string,value:string>>")
    got = {r.id: r.m for r in add_last_wins_maps(df, {"m": F.col("e")}).collect()}
    for i, entries in rows:
        want = expected(entries)
        assert (got[i] or {}) == want


def test_pairwise_and_sorted_keep_the_same_entries_in_order(spark):
    rng = random.Random(11)
    rows = [(i, [(f"k{rng.randrange(5)}", f"v{j}") for j in range(n)])
            for i, n in enumerate([1, 2, 7, 40, 300])]
    df = spark.createDataFrame(rows, "id int, e array<struct<key:string,value:string>>")
    out = df.select("id", last_entries(F.col("e")).alias("a"),
                    last_of_sorted(sorted_by_key(F.col("e"))).alias("b")).collect()
    for r in out:
        entries = dict(rows)[r.id]
        assert [tuple(x) for x in r.a] == [tuple(x) for x in r.b] == list(expected(entries).items())
