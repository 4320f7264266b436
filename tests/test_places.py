import json

import pytest
from pyspark.sql import functions as F

from placeframe.functions.maps import map_to_json
from placeframe.operators.places import osm_places, place_part

NODES = "osm_id bigint, lat double, lon double, tags array<struct<key:string,value:string>>"

# (case, tags, expected (class, type) rows) following the default style.
CASES = [
    (0, [("shop", "gift"), ("addr:street", "Gannet Row"), ("addr:country", "QO"),
         ("addr:postcode", "Q7 41"), ("addr:housenumber", "206")], [("shop", "gift")]),
    (1, [], []),
    (2, [("amenity", "restaurant"), ("cuisine", "thai"), ("foo", "bar")],
     [("amenity", "restaurant")]),
    (3, [("amenity", "cafe"), ("name", "X")], []),
    (4, [("amenity", "cafe"), ("addr:housenumber", "3")], [("place", "house")]),
    (5, [("tourism", "hotel"), ("shop", "gift")], [("tourism", "hotel"), ("shop", "gift")]),
    (6, [("natural", "peak")], []),
    (7, [("natural", "peak"), ("brand", "X")], [("natural", "peak")]),
    (8, [("highway", "crossing"), ("name", "X")], []),
    (9, [("highway", "path"), ("ref", "A1")], []),
    (10, [("building", "yes"), ("addr:housenumber", "3")], []),
    (11, [("building", "yes"), ("shop", "gift"), ("name", "X")],
     [("shop", "gift"), ("building", "yes")]),
    (12, [("bridge", "yes"), ("name", "X"), ("addr:housenumber", "3")], []),
    (13, [("postal_code", "1"), ("addr:postcode", "2")], [("postal_code", "1")]),
    (14, [("addr:postcode", "2"), ("addr:housenumber", "3")], [("place", "house")]),
    (15, [("addr:housename", "Villa")], [("place", "house")]),
    (16, [("place", "city"), ("addr:country", "France")], [("place", "city")]),
    (17, [("place", "city"), ("addr:city", "A"), ("is_in:city", "B"), ("tiger:county", "C")],
     [("place", "city")]),
    (18, [("place", "city"), ("admin_level", "+4")], [("place", "city")]),
    (19, [("place", "city"), ("admin_level", "4.0")], [("place", "city")]),
    (20, [("place", "city"), ("name:source", "s"), ("name:prefix", "St"), ("name:en", "Y"),
          ("brand:wikidata", "Q1")], [("place", "city")]),
    (21, [("shop", "gift"), ("name", 'The "Best"')], [("shop", "gift")]),
    (22, [("landuse", "meadow")], []),
    (23, [("addr:postcode", "Q7 41")], [("addr:postcode", "Q7 41")]),
    (24, [("shop", "")], [("shop", "")]),
]


@pytest.fixture(scope="module")
def nodes(spark):
    rows = [(c, 12.250125, 33.500375, [{"key": k, "value": v} for k, v in tags])
            for c, tags, _ in CASES]
    return spark.createDataFrame(rows, NODES)


@pytest.fixture(scope="module")
def places(nodes):
    return {(r.osm_id, r["class"], r.type): r for r in osm_places(nodes).collect()}


def test_classes_per_case(places):
    for case, _tags, expected in CASES:
        got = sorted((c, t) for (i, c, t) in places if i == case)
        assert got == sorted(expected), case


def test_shared_columns(places):
    r = places[(0, "shop", "gift")]
    assert r.osm_type == "N"
    assert r.geometry == "SRID=4326;POINT(12.250125 33.500375)"
    assert r.address == {"street": "Gannet Row", "country": "QO", "postcode": "Q7 41",
                         "housenumber": "206"}
    assert r.name is None and r.extratags is None and r.admin_level == 0
    assert places[(2, "amenity", "restaurant")].extratags == {"cuisine": "thai"}
    assert places[(13, "postal_code", "1")].address == {"postcode": "2"}
    assert places[(15, "place", "house")].name == {"addr:housename": "Villa"}
    assert places[(15, "place", "house")].address is None
    assert places[(16, "place", "city")].address is None
    assert places[(17, "place", "city")].address == {"city": "B", "tiger:county": "C"}
    assert places[(18, "place", "city")].admin_level == 4
    assert places[(19, "place", "city")].admin_level == 0
    r20 = places[(20, "place", "city")]
    assert r20.name == {"name:en": "Y"}
    assert r20.extratags == {"name:prefix": "St", "brand:wikidata": "Q1"}


def test_json_is_valid(spark, nodes):
    p = osm_places(nodes).where("osm_id = 21")
    text = p.select(map_to_json(F.col("name")).alias("j")).first().j
    assert json.loads(text) == {"name": 'The "Best"'}


def test_admin_level_forms(spark):
    vals = ["+4", "4.0", " 6", "8 ", "x", "99999", "-3", "7\n", "32767", "0012"]
    rows = [(i, 0.0, 0.0, [{"key": "admin_level", "value": v}]) for i, v in enumerate(vals)]
    rows.append((99, 0.0, 0.0, [{"key": "admin_level", "value": "5"},
                                {"key": "admin_level", "value": "bad"}]))
    df = spark.createDataFrame(rows, NODES)
    got = {r.osm_id: r.admin_level for r in place_part(df, "admin_level").collect()}
    assert [got[i] for i in range(len(vals))] == [4, 0, 0, 0, 0, 0, -3, 0, 32767, 12]
    assert got[99] == 5


def test_country_two_bytes(spark):
    tags = [("addr:country", "fr"), ("country_code", "France"), ("ISO3166-1", "ÆØ")]
    df = spark.createDataFrame([(1, 0.0, 0.0, [{"key": k, "value": v} for k, v in tags])], NODES)
    assert place_part(df, "country").first().country == "fr"


def test_parts(spark):
    tags = [("building", "yes"), ("bridge", "yes"), ("shop", "gift"), ("name", "X"),
            ("name", "Y"), ("ref", "A"), ("iata", "B")]
    df = spark.createDataFrame([(1, 0.0, 0.0, [{"key": k, "value": v} for k, v in tags])], NODES)
    assert [(r.pos, r["class"]) for r in place_part(df, "main_classes").collect()] == [(2, "shop")]
    assert [(r.pos, r["class"]) for r in place_part(df, "named_classes").collect()] == [
        (0, "building")]
    assert [(r.pos, r.reason) for r in place_part(df, "suppressed_classes").collect()] == [
        (1, "with_name_key")]
    assert place_part(df, "names").first().name == {"name": "Y"}
    assert place_part(df, "refs").first().refs == {"ref": "A", "iata": "B"}
    assert place_part(df, "fallback").count() == 0


def test_unnamed_suppression_and_fallback(spark):
    tags = [("building", "yes"), ("junction", "x")]
    df = spark.createDataFrame([(1, 0.0, 0.0, [{"key": k, "value": v} for k, v in tags])], NODES)
    assert {r.reason for r in place_part(df, "suppressed_classes").collect()} == {"unnamed"}
    assert place_part(df, "fallback").count() == 0
    only_fb = spark.createDataFrame([(2, 0.0, 0.0, [{"key": "postcode", "value": "1"},
                                                    {"key": "landuse", "value": "x"}])], NODES)
    # landuse is with_name (unnamed), which blocks the fallback bucket
    assert place_part(only_fb, "fallback").count() == 0


def test_null_and_empty_keys_are_ignored(spark):
    tags = [{"key": None, "value": "x"}, {"key": "", "value": "y"},
            {"key": "shop", "value": None}]
    df = spark.createDataFrame([(1, 0.0, 0.0, tags)], NODES)
    rows = osm_places(df).collect()
    assert [(r["class"], r.type) for r in rows] == [("shop", None)]
