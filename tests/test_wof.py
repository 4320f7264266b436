import json

import pytest

from placeframe.operators import wof as W

MEMBERS = "archive string, member string, member_kind string, content string"

# A document about an invented place, made up for the test.
HARBOUR = {
    "id": 700200, "type": "Feature", "bbox": [7, 3, 8, 4],
    "geometry": {"type": "Point", "coordinates": [7.75, 3.25]},
    "properties": {
        "wof:name": "Ostrel Quay", "wof:country": "QO", "iso:country": "QO",
        "lbl:longitude": 7.5, "lbl:latitude": 3.5, "geom:longitude": 7.751, "geom:latitude": 3.252,
        "name:eng_x_variant": ["OQ", "Ostrelle"], "name:deu_x_preferred": ["Ostrelkai"],
        "name:eng_ca_x_preferred": ["Ostrel Quay"], "name:eng_x_preferred": ["Ostrel Quay"],
        "wof:hierarchy": [{"locality_id": 700200, "region_id": 700020, "country_id": 700002, "continent_id": 700001}],
    },
}


def docs_of(spark, props_list):
    rows = [("a.tar", f"m/{i}.geojson", "file",
             p if isinstance(p, str) else json.dumps({"id": i + 1, "properties": p}))
            for i, p in enumerate(props_list)]
    return W.document_rows(spark.createDataFrame(rows, MEMBERS))


def record(spark, props, **kw):
    return W.wof_records(docs_of(spark, [props]), **kw).first()


def test_a_whole_document(spark):
    rows = [("a.tar", "x/1.geojson", "file", json.dumps(HARBOUR))]
    docs = W.document_rows(spark.createDataFrame(rows, MEMBERS))
    r = W.wof_records(docs, metadata=True).first()
    assert r.wof_id == 700200 and r.continent_id == 700001 and r.county_id == 0
    assert r.geometry == "SRID=4326;POINT(3.500000 7.500000)"
    assert r.preferred_names == {"eng": "Ostrel Quay", "eng_ca": "Ostrel Quay", "deu": "Ostrelkai"}
    assert r.variant_names == {"eng": "OQ"}
    assert r.country_code == "QO"
    assert r.metadata == {"iso:country": "QO", "wof:name": "Ostrel Quay"}
    ll = W.wof_records(docs, layout_latlong=True).first()
    assert (ll.latitude, ll.longitude) == (3.5, 7.5)


def test_empty_properties(spark):
    r = record(spark, {}, metadata=True)
    assert r.continent_id is None and r.geometry is None and r.country_code == ""
    assert r.preferred_names == {} and r.variant_names == {} and r.metadata == {}


@pytest.mark.parametrize("props,lat", [
    ({"z:latitude": 1.5, "a:latitude": 2.5}, 1.5),
    ({"a:latitude": 0, "b:latitude": 2.5}, 2.5),
    ({"a:latitude": "1", "b:latitude": 2, "c:latitude": "3"}, 2.0),
    ({"ne:LATITUDE": 1, "x:Latitude": 2}, 2.0),
])
def test_latitude(spark, props, lat):
    r = record(spark, props, layout_latlong=True)
    assert r.latitude == lat and r.longitude is None


def test_metadata_after_winner(spark):
    r = record(spark, {"a:latitude": "1", "b:latitude": 2, "c:latitude": "3"}, metadata=True)
    assert r.metadata == {"c:latitude": "3"}
    r = record(spark, {"country": "A", "a:country": "", "b:country": "B", "c:country": "C"},
               metadata=True)
    assert r.country_code == "B" and r.metadata == {"country": "A", "c:country": "C"}


def test_names(spark):
    r = record(spark, {"name:eng_x_preferred": ["A"], "label:eng_x_preferred": ["B", "C"]})
    assert r.preferred_names == {"eng": "B"}
    r = record(spark, {"name:eng_x_variant": [], "name:fra_x_variant": "A",
                       "name:deu_x_variant": [5]}, metadata=True)
    assert r.variant_names == {"deu": ""} and r.metadata == {}


def test_hierarchy(spark):
    h = W.hierarchy(docs_of(spark, [{"wof:hierarchy": []},
                                    {"wof:hierarchy": [{"country_id": 1},
                                                       {"country_id": 2, "region_id": 3}]},
                                    {"wof:hierarchy": "x"}])).orderBy("wof_id").collect()
    assert h[0].country_id is None and h[2].country_id is None
    assert (h[1].country_id, h[1].region_id, h[1].macroregion_id) == (1, 0, 0)


def test_metadata_only_strings(spark):
    r = record(spark, {"s": "12", "n": 12, "z": None, "o": {"k": "v"}}, metadata=True)
    assert r.metadata == {"s": "12"}


def test_roles(spark):
    keys = ["ne:LATITUDE", "x:Latitude", "latitude", "country", "a:country",
            "name:eng_x_preferred", "label:fra_ca_x_variant", "eng_x_preferred",
            "geom:longitude", "longitude"]
    props = "{" + ",".join(f'"{k}":1' for k in keys) + "}"
    docs = docs_of(spark, ['{"id":7,"properties":' + props + "}"])
    got = [(r.key, r.role, r.lang) for r in W.property_roles(docs).orderBy("pos").collect()]
    assert got == [("ne:LATITUDE", "other", None), ("x:Latitude", "latitude", None),
                   ("latitude", "other", None), ("country", "other", None),
                   ("a:country", "country", None), ("name:eng_x_preferred", "preferred_name",
                                                    "eng"),
                   ("label:fra_ca_x_variant", "variant_name", "fra_ca"),
                   ("eng_x_preferred", "other", None), ("geom:longitude", "longitude", None),
                   ("longitude", "other", None)]


def test_features_and_quarantine(spark):
    rows = [("a.tar", "d/1.geojson", "file", '{"id":5,"properties":{"b":1,"a":2,"b":3}}'),
            ("a.tar", "d/2.geojson", "file", '{"id":"x","properties":{}}'),
            ("a.tar", "d/3.geojson", "file", '{"id":7,"prop'),
            ("a.tar", "d/4.geojson", "file", ""),
            ("a.tar", "d/5.GEOJSON", "file", "{}"),
            ("a.tar", "d/6xgeojson", "file", '{"id":6}'),
            ("a.tar", "d", "dir", None),
            ("a.tar", "l.geojson", "symlink", None),
            ("a.tar", "d/7.geojson", "file", "[1,2]")]
    m = spark.createDataFrame(rows, MEMBERS)
    f = {r.member: r for r in W.geojson_features(m).collect()}
    assert f["d/1.geojson"].property_keys == ["b", "a", "b"] and f["d/1.geojson"].wof_id == 5
    assert f["d/2.geojson"].wof_id == 0 and f["d/2.geojson"].property_keys == []
    assert f["d/3.geojson"].corrupt and f["d/3.geojson"].wof_id is None
    assert f["d/6xgeojson"].property_keys == [] and not f["d/6xgeojson"].corrupt
    assert f["d/7.geojson"].corrupt
    assert set(f) == {"d/1.geojson", "d/2.geojson", "d/3.geojson", "d/6xgeojson", "d/7.geojson"}
    q = {r.member: r.reason for r in W.quarantine(m).collect()}
    assert q == {"d/3.geojson": "malformed", "d/4.geojson": "empty", "d/5.GEOJSON": "name",
                 "d": "not a file", "l.geojson": "not a file", "d/7.geojson": "malformed"}


def test_a_document_is_exactly_one_object(spark):
    whole = ['{"id":1,"properties":{}}', ' {"id":1,"properties":{"b":1,"a":2,"b":3}} \n', '{"id":3,"properties":[1]}', "{}"]
    broken = ['{"id":1,"properties":{}} trailing', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '[{"id":1}]', '{"id":1', "", "7", None]
    rows = spark.createDataFrame([(t,) for t in whole + broken], "content string")
    got = [(r.content, r.corrupt) for r in W.parse_documents(rows).select("content", "corrupt").collect()]
    assert got == [(t, False) for t in whole] + [(t, True) for t in broken]
