"""Plan shape of the per-row jobs, and results independent of partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from placeframe.operators.places import osm_places
from placeframe.operators.wof import document_rows, wof_records
from placeframe.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def bag(df):
    return Counter(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r)
                   for r in df.collect())


def test_place_rows_need_no_shuffle_and_no_python(spark, data_dir):
    nodes = read_table(spark, f"{data_dir}/sf0.01", "osm_nodes")
    plan = plan_text(osm_places(nodes))
    assert "Exchange" not in plan
    assert not any(p in plan for p in PYTHON_NODES)
    # Filters on the result reach the scan.
    pushed = plan_text(osm_places(nodes.where(F.col("osm_id") > 0)))
    assert "PushedFilters: [IsNotNull(osm_id), GreaterThan(osm_id,0)]" in pushed


def test_records_need_no_shuffle_and_no_python(spark, data_dir):
    members = read_table(spark, f"{data_dir}/sf0.01", "wof_members")
    plan = plan_text(wof_records(document_rows(members)))
    assert "Exchange" not in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_place_rows_do_not_depend_on_partitioning(spark, data_dir):
    nodes = read_table(spark, f"{data_dir}/odd", "osm_nodes")
    one = bag(osm_places(nodes.coalesce(1)))
    many = bag(osm_places(nodes.repartition(7)))
    assert one == many and sum(one.values()) > 0
