"""The nearest site of every point, held against comparing all pairs."""

import math
import random

import pytest

from placeframe.operators.directory import match_records, nearest_settlements
from placeframe.operators.nearest import nearest_sites


def km(a, b):
    (p, q), (r, s) = ((math.radians(v) for v in x) for x in (a, b))
    chord = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(chord)))


def scattered(rng, n):
    """Places all over the globe, crowded in one town, at the poles and at the 180th meridian."""
    spots = [lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
             lambda: (48 + rng.uniform(0, 0.01), 11 + rng.uniform(0, 0.01)),
             lambda: (rng.choice([-1, 1]) * rng.uniform(89, 90), rng.uniform(-180, 180)),
             lambda: (rng.uniform(-5, 5), rng.choice([-1, 1]) * rng.uniform(179.5, 180))]
    return [tuple(round(v, 6) for v in rng.choice(spots)()) for _ in range(n)]


@pytest.mark.parametrize("by", [[], ["name"]])
def test_equals_comparing_all_pairs(spark, by):
    rng = random.Random(7)
    names = ["common"] * 6 + ["rare", "lone"]
    points = [(i, rng.choice(names), *p) for i, p in enumerate(scattered(rng, 300))]
    sites = [(i, rng.choice(names[:7]), *p) for i, p in enumerate(scattered(rng, 400))]
    sites += [(i + 1000, *s[1:]) for i, s in enumerate(sites[:50])]
    found = nearest_sites(spark.createDataFrame(points, "point int, name string, lat double, lon double"),
                          spark.createDataFrame(sites, "id bigint, name string, lat double, lon double"), by)
    got = {r.point: (r.site_id, r.distance_km) for r in found.collect()}
    assert len(got) == len(points)
    for i, name, *at in points:
        near = min(((km(at, s[2:]), s[0]) for s in sites if not by or s[1] == name), default=None)
        if near is None:
            assert got[i] == (None, None)
        else:
            assert got[i][0] == near[1]
            assert got[i][1] == pytest.approx(near[0], abs=1e-6)


def test_lowest_id_wins_among_equally_near(spark):
    points = spark.createDataFrame([(0.0, 10.1), (None, 3.0)], "lat double, lon double")
    sites = spark.createDataFrame([(9, 0.0, 10.0), (4, 0.0, 10.2), (7, 0.0, 10.2), (1, None, 10.1)],
                                  "id bigint, lat double, lon double")
    got = sorted((r.lon, r.site_id) for r in nearest_sites(points, sites).collect())
    assert got == [(3.0, None), (10.1, 4)]


def test_no_sites(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    sites = spark.createDataFrame([], "id bigint, lat double, lon double")
    assert [tuple(r) for r in nearest_sites(points, sites).collect()] == [(1.0, 2.0, None, None)]


def point(lat, lon):
    return f"SRID=4326;POINT({lat:.6f} {lon:.6f})"


PLACES = "osm_id bigint, class string, type string, name map<string,string>, geometry string"


def test_settlement_of_each_place(spark):
    places = spark.createDataFrame([
        (1, "place", "village", {"name": "Ober"}, point(10, 179.9)),
        (1, "amenity", "inn", {"name": "Ober"}, point(10, 179.9)),
        (2, "place", "town", None, point(10, -179.95)),
        (3, "place", "house", None, point(10, -179.9)),
        (4, "place", "City", {"name": "Unter"}, point(-80, 0)),
    ], PLACES)
    got = {(r.osm_id, r["class"]): (r.settlement_id, r.settlement_name) for r in nearest_settlements(places).collect()}
    assert got == dict.fromkeys([(1, "amenity"), (2, "place"), (3, "place"), (4, "place")], (1, {"name": "Ober"}))


def test_records_match_by_name(spark):
    places = spark.createDataFrame([
        (5, "place", "town", {"name": " ΚΟΣ", "alt": "Kos"}, point(36.8, 27.1)),
        (6, "shop", "kos", {"name": "kos"}, point(36.9, 27.1)),
        (7, "place", "town", {"name": " "}, point(1, 1)),
        (8, "place", "town", None, point(1, 1)),
    ], PLACES)
    records = spark.createDataFrame([
        (1, 50, {"ell": "κος"}, None, point(36.95, 27.1)),
        (2, 50, {"eng": "KOS "}, {"ell": "Κοσ"}, point(36.9, 27.1)),
        (3, 51, {"eng": "Kos"}, None, None),
        (4, 52, {"eng": ""}, {"eng": None}, point(1, 1)),
        (5, 53, None, None, point(1, 1)),
    ], "id bigint, wof_id bigint, preferred_names map<string,string>, variant_names map<string,string>, geometry string")
    got = sorted(((r.wof_id, r.osm_id) for r in match_records(records, places).collect()), key=str)
    assert got == [(50, 5), (50, 6), (51, None), (52, None), (53, None)]
