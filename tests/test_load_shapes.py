"""Ways and relations as places, with nested and circular relations."""

import random

from placeframe.operators.extents import relation_extents
from placeframe.plans.load_shapes import load_shapes
from placeframe.sources.tables import SCHEMAS

BOX = "osm_id bigint, south double, north double, west double, east double"


def relation_frame(spark, members):
    rows = [(r, [(i, k, "") for k, i in m]) for r, m in members]
    return spark.createDataFrame(rows, "osm_id bigint, members array<struct<id:bigint,kind:string,role:string>>")


def test_relation_extents_follow_members_at_any_depth(spark):
    """Random nested and circular relations, and a chain of 40, against a plain search."""
    rng = random.Random(3)
    members = {r: [("R", rng.randrange(60)) for _ in range(rng.randrange(3))]
               + [("N", rng.randrange(20)) for _ in range(rng.randrange(2))] for r in range(60)}
    members |= {r: [("R", r + 1)] for r in range(100, 140)} | {140: [("N", 3), ("R", 130)]}
    nodes = {n: (rng.uniform(-80, 80), rng.uniform(-170, 170)) for n in range(18)}
    boxes = spark.createDataFrame([(n, a, a, b, b) for n, (a, b) in nodes.items()], BOX)
    found = relation_extents(relation_frame(spark, members.items()), boxes, boxes.limit(0))
    want = {}
    for start in members:
        seen, todo, at = {start}, [start], []
        while todo:
            for kind, i in members.get(todo.pop(), []):
                if kind == "N" and i in nodes:
                    at.append(nodes[i])
                elif kind == "R" and i not in seen:
                    seen.add(i)
                    todo.append(i)
        if at:
            lats, lons = zip(*at)
            want[start] = (min(lats), max(lats), min(lons), max(lons))
    assert {r.osm_id: tuple(r)[1:] for r in found.collect()} == want


def test_load(spark):
    def rows(name, *values):
        schema = spark.createDataFrame([], SCHEMAS[name]).schema
        return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)

    files = rows("extract_files", {"file_id": 1, "required_features": ["DenseNodes"]},
                    {"file_id": 2, "required_features": ["HistoricalInformation"]})
    nodes = rows("osm_nodes", *({"osm_id": i, "file_id": f, "lat_raw": lat, "lon_raw": lon, "tags": []}
                                   for i, f, lat, lon in [(1, 1, 10**7, 2 * 10**7), (2, 1, 3 * 10**7, 0),
                                                          (1, 1, 5 * 10**7, 10**7), (9, 2, 8 * 10**8, 0)]))
    park, name = ("leisure", "park"), ("name", "Green")
    ways = rows("osm_ways", *({"osm_id": i, "file_id": f, "tags": t, "node_ids": n} for i, f, t, n in [
        (5, 1, [park, name], [1, 2, 1, 77]), (5, 1, [park, name], [1, 2, 1, 77]),
        (6, 1, [park], [9, 77]), (7, 1, [park], [1]), (7, 1, [park], [2]), (8, 2, [park], [1]), (4, 1, [], [2])]))
    relations = rows("osm_relations", {"osm_id": 5, "file_id": 1, "tags": [park], "members": [(6, "R", "")]},
                        {"osm_id": 6, "file_id": 1, "tags": [], "members": [(5, "R", ""), (4, "W", "outer")]})
    table, metrics = load_shapes(spark, nodes, ways, relations, files, "shapes_test")
    got = sorted((r.osm_id, r.osm_type, r.geometry, r["class"], r.type, r.name) for r in table.collect())
    assert got == [(5, "R", "SRID=4326;POINT(3.000000 0.000000)", "leisure", "park", None),
                   (5, "W", "SRID=4326;POINT(3.000000 1.000000)", "leisure", "park", {"name": "Green"})]
    refused = sorted((r.osm_id, r.geometry is None) for r in spark.table("shapes_test_quarantine").collect())
    assert refused == [(6, True), (7, False), (7, False)]
    assert (metrics.places_written, metrics.places_quarantined) == (2, 3)
