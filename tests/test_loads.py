"""Loads, appends and writers over the sf0.01 tables."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from placeframe.functions.copy_text import copy_field, copy_line
from placeframe.operators.places import node_coordinates, osm_places
from placeframe.plans import jobs
from placeframe.plans.load_osm import load_osm
from placeframe.sinks.copy_lines import place_lines
from placeframe.sources.tables import read_table

SUPPORTED = ("OsmSchema-V0.6", "DenseNodes")


def bag(df):
    def norm(v):
        if isinstance(v, dict):
            return tuple(sorted(v.items()))
        return v
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def loaded(spark, folder):
    nodes = read_table(spark, folder, "osm_nodes")
    files = read_table(spark, folder, "extract_files")
    table, metrics = load_osm(spark, nodes, files, table="check_place")
    return table, metrics, spark.table("check_place_quarantine")


def test_load_metrics_count_the_same_run(spark, folder, loaded, data_dir):
    table, m, quarantine = loaded
    con = duckdb.connect()
    read, rejected, accepted, distinct = con.sql(f"""
        WITH n AS (SELECT * FROM '{folder}/osm_nodes.parquet'),
        f AS (SELECT file_id, len(list_filter(required_features, lambda x:
                      x NOT IN ('OsmSchema-V0.6', 'DenseNodes'))) = 0 AS ok
              FROM '{folder}/extract_files.parquet'),
        j AS (SELECT n.*, COALESCE(f.ok, true) AS ok FROM n LEFT JOIN f USING (file_id))
        SELECT count(*), count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok),
               (SELECT count(*) FROM (SELECT DISTINCT osm_id,
                   (COALESCE(lat_offset, 0) + COALESCE(granularity, 100) * lat_raw)::DOUBLE * 1e-9,
                   (COALESCE(lon_offset, 0) + COALESCE(granularity, 100) * lon_raw)::DOUBLE * 1e-9,
                   tags FROM j WHERE ok))
        FROM j""").fetchall()[0]
    assert (m.rows_read, m.rows_rejected) == (read, rejected)
    assert m.rows_repeated == accepted - distinct
    assert m.places_written == table.count()
    assert m.places_quarantined == quarantine.count()


def test_table_files_are_sorted_ranges(spark, loaded):
    table, _m, _q = loaded
    spans = (table.withColumn("f", F.input_file_name())
             .groupBy("f").agg(F.min("osm_id").alias("lo"), F.max("osm_id").alias("hi"),
                               F.count(F.lit(1)).alias("n")).collect())
    spans.sort(key=lambda s: s.lo)
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
    for s in spans:
        ids = [r.osm_id for r in table.where(F.input_file_name() == s.f).collect()]
        assert ids == sorted(ids)


def test_record_loads_have_unique_ids(spark, folder):
    recs = jobs.load_records(spark, folder)
    assert recs.count() == recs.select("id").distinct().count()
    want = jobs.records(spark, folder).drop("id")
    assert bag(recs.drop("id")) == bag(want)
    appended = jobs.load_records_append(spark, folder)
    assert appended.count() == appended.select("id").distinct().count()
    assert bag(appended.drop("id")) == bag(want)


def test_table_write_holds_every_row_twice(spark, folder):
    once = bag(jobs.places(spark, folder))
    twice = bag(jobs.write_then_append(spark, folder))
    assert twice == Counter({k: 2 * v for k, v in once.items()})


def test_copy_line_format(spark):
    # A made-up place row with a quote, a newline and an empty type.
    rows = spark.createDataFrame(
        [(7, "N", "SRID=4326;POINT(1.000000 2.000000)", "shop", "", 0,
          {"name": 'A "B"\nC'}, None, None)],
        "osm_id bigint, osm_type string, geometry string, class string, type string, "
        "admin_level smallint, name map<string,string>, address map<string,string>, "
        "extratags map<string,string>")
    line = place_lines(rows).first().line
    assert line == ('7|"N"|"SRID=4326;POINT(1.000000 2.000000)"|"shop"|""|0|'
                    '"{""name"":""A \\""B\\""\\nC""}"||')
    assert copy_line([copy_field(F.lit(None).cast("bigint"), "number")]) is not None


def test_place_load_in_lat_long_layout(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    nodes = read_table(spark, folder, "osm_nodes")
    files = read_table(spark, folder, "extract_files")
    table, _m = load_osm(spark, nodes, files, table="place_latlong", latlong=True)
    assert table.columns[:4] == ["osm_id", "osm_type", "latitude", "longitude"]
    points, _m2 = load_osm(spark, nodes, files, table="place_points")
    want = Counter((r.osm_id, r["class"], r.geometry) for r in points.collect())
    got = Counter((r.osm_id, r["class"], "SRID=4326;POINT(%.6f %.6f)" % (r.latitude, r.longitude))
                  for r in table.collect())
    assert got == want


def test_clustered_write_keeps_rows_and_sorts_files(spark, folder):
    table = jobs.clustered_places(spark, folder)
    assert bag(table) == bag(jobs.places(spark, folder))
    by_file = {}
    for r in table.select("osm_id", F.input_file_name().alias("f")).collect():
        by_file.setdefault(r.f, []).append(r.osm_id)
    assert all(ids == sorted(ids) for ids in by_file.values())
