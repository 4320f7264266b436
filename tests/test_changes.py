"""Change files applied to a stored place table."""

import os

from placeframe.plans.changes import CHANGES, apply_changes, place_differences
from placeframe.sinks.tables import create_parted_table

PLACE = ("osm_id bigint, osm_type string, geometry string, class string, type string, admin_level smallint, "
         "name map<string,string>, address map<string,string>, extratags map<string,string>")


def stored(spark, table):
    return sorted((r.osm_id, r.osm_type, r["class"], r.type) for r in spark.table(table).collect())


def part_files(spark, table):
    return {f: os.path.getmtime(f.removeprefix("file:")) for f in spark.table(table).inputFiles()}


def test_changes(spark):
    rows = [(i, "N", "p", "place", "old", 0, None, None, None) for i in range(40)]
    rows += [(1, "N", "p", "shop", "old", 0, None, None, None), (1, "W", "p", "shop", "old", 0, None, None, None)]
    create_parted_table(spark.createDataFrame(rows, PLACE), "updated_test", "osm_id", 8)
    village = [("place", "village")]
    changes = spark.createDataFrame([
        (1, 3, "modify", 1.0, 2.0, village), (1, 2, "delete", None, None, []), (1, 3, "modify", 1.0, 2.0, village),
        (2, 9, "delete", None, None, []), (2, 8, "create", 1.0, 2.0, village),
        (3, 2, "modify", 1.0, 2.0, []), (77, 1, "create", 1.0, 2.0, village),
        (78, 1, "create", 1.0, 2.0, [("place", "a"), ("place", "b")])], CHANGES)
    want = sorted([(i, "N", "place", "old") for i in range(4, 40)] + [
        (0, "N", "place", "old"), (1, "N", "place", "village"), (1, "W", "shop", "old"), (77, "N", "place", "village")])
    apply_changes(spark, changes, "updated_test")
    assert stored(spark, "updated_test") == want
    assert stored(spark, "updated_test_quarantine") == [(78, "N", "place", "a"), (78, "N", "place", "b")]
    apply_changes(spark, changes, "updated_test")
    assert stored(spark, "updated_test") == want


def test_only_touched_parts_are_rewritten(spark):
    """Deleting all rows of a part empties it; the files of other parts stay."""
    rows = [(i, "N", "p", "place", "old", 0, None, None, None) for i in range(4)]
    create_parted_table(spark.createDataFrame(rows, PLACE), "parts_test", "osm_id", 64)
    before = part_files(spark, "parts_test")
    assert len(before) == 4
    apply_changes(spark, spark.createDataFrame([(2, 1, "delete", None, None, [])], CHANGES), "parts_test")
    assert stored(spark, "parts_test") == [(i, "N", "place", "old") for i in (0, 1, 3)]
    after = part_files(spark, "parts_test")
    assert len([f for f in before if after.get(f) == before[f]]) == 3


def test_differences(spark):
    def places(*rows):
        return spark.createDataFrame([(i, "N", "p", "place", t, 0, name, None, None) for i, t, name in rows], PLACE)

    before = places((1, "a", {"x": "1", "y": "2"}), (2, "a", None), (3, "a", None), (4, "a", {"x": "1"}))
    after = places((1, "a", {"y": "2", "x": "1"}), (2, "b", None), (4, "a", None), (5, "a", None))
    got = sorted((r.osm_id, r.change, r.type) for r in place_differences(before, after).collect())
    assert got == [(2, "changed", "b"), (3, "removed", None), (4, "changed", "a"), (5, "added", "a")]
    assert place_differences(before, before).isEmpty()
