"""Loads straight from extract files and tar bundles."""

import tempfile

from placeframe.plans.load_osm import load_osm_files
from tests.test_pbf import sample_file


def test_place_load_from_extract_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sample_file(folder, "a.osm.pbf")
    sample_file(folder, "b.osm.pbf", required=("OsmSchema-V0.6", "HistoricalInformation"))
    table, m = load_osm_files(spark, folder, table="file_place")
    rows = [(r.osm_id, r["class"], r.type, r.name) for r in table.collect()]
    assert rows == [(10, "shop", "gift", {"name": "X"})]
    assert (m.rows_read, m.rows_rejected, m.rows_repeated) == (10, 5, 0)
    assert (m.places_written, m.places_quarantined) == (1, 0)
    # Untagged nodes dropped while decoding: same table, tagged nodes counted.
    table, m = load_osm_files(spark, folder, table="file_place_tagged", tagged_only=True)
    assert [(r.osm_id, r["class"]) for r in table.collect()] == [(10, "shop")]
    assert (m.rows_read, m.rows_rejected, m.places_written) == (6, 3, 1)
