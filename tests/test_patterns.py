"""Key-pattern matching in Spark against a plain-Python statement, on random keys."""

import random

from pyspark.sql import functions as F

from placeframe.operators.styles import pattern_kind
from placeframe.operators.tags import filter_tags

ALPHABET = ["a", "b", ":", "_", "A", "é", " "]


def py_match(pattern, key):
    kind = pattern_kind(pattern)
    if kind == "exact":
        return key == pattern
    if kind == "prefix":
        return key.startswith(pattern[:-1])
    if kind == "suffix":
        return key.endswith(pattern[1:])
    return False


def word(rng, n):
    return "".join(rng.choice(ALPHABET) for _ in range(n))


def test_filter_tags_matches_python(spark):
    rng = random.Random(3)
    patterns = sorted({word(rng, 2), word(rng, 1) + "*", "*" + word(rng, 2), "a:*", "*:b", "ab"})
    keys = [word(rng, rng.randrange(0, 5)) for _ in range(600)] + ["", "a:", ":b", "ab"]
    rows = [(i, [{"key": k, "value": str(i)}]) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "id int, tags array<struct<key:string,value:string>>")
    got = {r.id: len(r.kept) for r in
           df.select("id", filter_tags(F.col("tags"), patterns).alias("kept")).collect()}
    for i, k in enumerate(keys):
        assert got[i] == int(any(py_match(p, k) for p in patterns)), (k, patterns)
