"""Load ways and relations into a place table, each as the point amid the nodes it is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeframe.operators.extents import node_extents, relation_extents, way_extents
from placeframe.operators.places import node_coordinates, osm_places
from placeframe.operators.styles import Style
from placeframe.plans.load_osm import LoadMetrics, accepted_nodes, store_places
from placeframe.session import WorkFolder

SHAPE_TABLE = "place_shapes"


def shape_places(shapes: DataFrame, content: str, extents: DataFrame, osm_type: str,
                 style: Style | None = None, axis_order: str = "lat_lon") -> DataFrame:
    """Place rows of ways or relations at the middle of their extents.

    Deliveries equal in id, tags and ``content`` (nodes or members) count once. Shapes that
    reach no node have no point.
    """
    tagged = shapes.where(F.size("tags") > 0).dropDuplicates(["osm_id", "tags", content])
    placed = tagged.select("osm_id", "tags").join(extents, "osm_id", "left").select(
        "osm_id", "tags", ((F.col("south") + F.col("north")) / 2).alias("lat"),
        ((F.col("west") + F.col("east")) / 2).alias("lon"))
    return osm_places(placed, style, axis_order).withColumn("osm_type", F.lit(osm_type))


def load_shapes(spark: SparkSession, nodes: DataFrame, ways: DataFrame, relations: DataFrame,
                files: DataFrame, table: str = SHAPE_TABLE, quarantine_table: str | None = None,
                style: Style | None = None, axis_order: str = "lat_lon", create: bool = True,
                append: bool = False) -> tuple[DataFrame, LoadMetrics]:
    """Load ways and relations into ``table``; returns (the stored table, metrics).

    Only files count whose required features are all understood. Rows that reach no known node,
    lack a class or type, or share their key with another row go to the quarantine. With
    ``append`` the rows can join the nodes in one place table.
    """
    nodes, ways, relations = (accepted_nodes(df, files).where("_supported") for df in (nodes, ways, relations))
    work = WorkFolder(spark, "shapes")
    try:
        node_boxes = work.store(node_extents(node_coordinates(nodes)), "nodes")
        way_boxes = work.store(way_extents(ways, node_boxes), "ways")
        relation_boxes = relation_extents(relations, node_boxes, way_boxes)
        places = shape_places(ways, "node_ids", way_boxes, "W", style, axis_order).union(
            shape_places(relations, "members", relation_boxes, "R", style, axis_order))
        metrics = LoadMetrics()
        store_places(spark, work.store(places, "places"), metrics, table, quarantine_table, create, append)
    finally:
        work.remove()
    return spark.table(table), metrics
