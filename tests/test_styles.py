import pytest
from pyspark.sql import functions as F

from placeframe.operators import styles as S
from placeframe.operators.tags import tag_classify, tag_pattern_filter

TAGS = "osm_id bigint, tags array<struct<key:string,value:string>>"


def classify(spark, pairs, style=None):
    df = spark.createDataFrame([(1, [{"key": k, "value": v} for k, v in pairs])], TAGS)
    rows = tag_classify(df, style or S.default_style()).orderBy("pos").collect()
    return [r.flags for r in rows]


@pytest.mark.parametrize("pattern,key,expected", [
    ("name:*", "name:en", True), ("name:*", "name", False), ("name:*", "anything", False),
    ("name", "name", True), ("name", "name:en", False), ("*source", "wikipedia:source", True),
    ("*source", "ref:source", True), ("*source", "anything", False), ("name:*", "name:", True),
    ("name:*", "NAME:EN", False), ("*source", "source", True), ("*source", "resource", True),
    ("*source", "source:date", False), ("name", "", False), ("*source", "", False),
])
def test_key_patterns(spark, pattern, key, expected):
    df = spark.createDataFrame([(1, [{"key": key, "value": "v"}])], TAGS)
    out = tag_pattern_filter(df, [pattern]).first().tags
    assert (len(out) == 1) == expected


def test_pattern_filter_keeps_order_and_repeats(spark):
    tags = [("name", "a"), ("foo", "b"), ("name:en", "c"), ("name", "d"), ("NAME", "e")]
    df = spark.createDataFrame([(1, [{"key": k, "value": v} for k, v in tags])], TAGS)
    out = tag_pattern_filter(df, ["name", "name:*", "*source"]).first().tags
    assert [(t.key, t.value) for t in out] == [("name", "a"), ("name:en", "c"), ("name", "d")]


def test_no_patterns_match_nothing(spark):
    df = spark.createDataFrame([(1, [{"key": "anything", "value": "v"}])], TAGS)
    assert tag_pattern_filter(df, []).first().tags == []


def test_parse_flags():
    assert S.parse_flags("main,with_name,fallback") == 11
    assert S.parse_flags("name,house") == 288
    assert S.parse_flags("main,skip") == 0
    assert S.parse_flags("main, with_name") == 1
    assert S.parse_flags("Main,bogus,") == 0


def test_flags_column_matches_python(spark):
    texts = ["main,with_name,fallback", "name,house", "skip", "main, with_name", "Main",
             "extra,bogus", "", "interpolation,address", "main,skip,name", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.f for r in df.select(S.flags_column(F.col("t")).alias("f")).collect()]
    assert got == [S.parse_flags(t or "") for t in texts]


def test_default_style_cases(spark):
    assert classify(spark, [("ref:source", "wikipedia")]) == [0]
    assert classify(spark, [("name:suffix", "Inc")]) == [2048]
    assert classify(spark, [("addr:housename", "Villa")]) == [288]
    assert classify(spark, [("emergency", "yes"), ("emergency", "a value")]) == [0, 1]
    # amenity: the first matching rule decides, even when it has no entry for the value
    assert classify(spark, [("amenity", "cafe"), ("amenity", "restaurant")]) == [0, 17]
    assert classify(spark, [("foo", "bar"), ("", "x"), ("Highway", "path")]) == [0, 0, 0]
    assert classify(spark, [("highway", "path"), ("highway", "Path")]) == [3, 1]
    assert len(S.default_style().rules) == 29


def test_pattern_kinds():
    assert [S.pattern_kind(p) for p in ["name", "name:*", "*source", "", "*", "*a*", "a*b",
                                       " name"]] == [
        "exact", "prefix", "suffix", "invalid", "invalid", "invalid", "invalid", "exact"]


def test_invalid_style_refused(spark):
    rules = spark.createDataFrame(
        [("bad", 0, ["name", "a*b"], [{"value": "", "flags": "name"}]),
         ("good", 0, ["name"], [{"value": "", "flags": "name"}, {"value": "x", "flags": "main"},
                                 {"value": "x", "flags": "extra"}])],
        "style_id string, rule_no int, key_patterns array<string>, "
        "value_flags array<struct<value:string,flags:string>>")
    with pytest.raises(ValueError):
        S.load_style(rules, "bad")
    good = S.load_style(rules, "good")
    assert good.rules[0].values == {"": 32, "x": 2048}
    check = {(r.pattern, r.kind, r.style_valid) for r in S.pattern_check(rules).collect()}
    assert ("a*b", "invalid", False) in check and ("name", "exact", True) in check
    entries = {(r.style_id, r.pattern, r.value, r.flags)
               for r in S.style_entries(rules).collect()}
    assert ("good", "name", "x", 2048) in entries and len(entries) == 4


def test_repeated_flags_count_once(spark):
    from placeframe.operators.styles import flags_column, parse_flags
    assert parse_flags("main,main,name") == 33
    row = spark.sql("select 'main,main,name' as f").select(flags_column(F.col("f")).alias("n")).first()
    assert row.n == 33


def test_a_style_of_many_entries_classifies(spark):
    from placeframe.operators.styles import classify_column, load_style
    rules = spark.range(1).selectExpr(
        "'large' as style_id", "1 as rule_no", "array('shop') as key_patterns",
        "transform(sequence(1, 3000), i -> struct(concat('v', i) as value, "
        "if(i % 2 = 0, 'main', 'extra') as flags)) as value_flags")
    style = load_style(rules, "large")
    tags = spark.createDataFrame([("shop", "v2999"), ("shop", "v3000"), ("shop", "w"), ("x", "v1")],
                                 "key string, value string")
    got = [r[0] for r in tags.select(classify_column(F.col("key"), F.col("value"), style)).collect()]
    assert got == [2048, 1, 0, 0]
