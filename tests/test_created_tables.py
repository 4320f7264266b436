"""Created tables over leftover folders, and what an append quarantines. Nodes are made up for the test."""

import os
import uuid

from placeframe.plans.load_osm import load_osm
from placeframe.session import warehouse_root
from placeframe.sinks.tables import write_table
from placeframe.sources.tables import SCHEMAS


def local(path):
    return path.removeprefix("file:")


def test_create_ignores_a_leftover_folder(spark):
    table = f"t{uuid.uuid4().hex}"
    os.makedirs(f"{local(warehouse_root(spark))}/{table}")
    for n in (3, 2):
        write_table(spark.range(n), table)
        assert spark.table(table).count() == n
    write_table(spark.range(4), table, append=True)
    assert spark.table(table).count() == 6


def test_an_append_quarantines_only_refused_rows(spark):
    table = f"t{uuid.uuid4().hex}"
    def nodes(*ids):
        rows = [dict(osm_id=i, extract_id="x", file_id=1, block_no=0, dense=True, lat_raw=lat, lon_raw=5,
                     tags=[dict(key="place", value="town"), dict(key="name", value="Made Up")]) for i, lat in ids]
        return spark.createDataFrame(rows, SCHEMAS["osm_nodes"])

    known = spark.createDataFrame([dict(file_id=1, extract_id="x", required_features=["OsmSchema-V0.6", "DenseNodes"])],
                                  SCHEMAS["extract_files"])
    load_osm(spark, nodes((1, 1), (2, 2)), known, table)
    stored, metrics = load_osm(spark, nodes((2, 9), (3, 3), (4, 4)), known, table, append=True)
    assert sorted(r.osm_id for r in stored.collect()) == [1, 2, 3, 4]
    assert [r.osm_id for r in spark.table(f"{table}_quarantine").collect()] == [2]
    assert (metrics.places_written, metrics.places_quarantined) == (2, 1)
    stored, metrics = load_osm(spark, nodes((5, 5), (6, None)), known, table, append=True)
    assert sorted(r.osm_id for r in stored.collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.osm_id for r in spark.table(f"{table}_quarantine").collect()) == [2, 6]
