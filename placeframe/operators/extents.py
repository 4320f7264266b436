"""How far ways and relations reach: the box around all nodes they are made of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeframe.session import WorkFolder

BOX = {"south": F.min, "north": F.max, "west": F.min, "east": F.max}


def merged(boxes: DataFrame) -> DataFrame:
    """One box per ``osm_id``, around all its boxes."""
    return boxes.groupBy("osm_id").agg(*(side(name).alias(name) for name, side in BOX.items()))


def node_extents(nodes: DataFrame) -> DataFrame:
    """A box around all positions that any delivery gives a node."""
    return merged(nodes.select("osm_id", F.col("lat").alias("south"), F.col("lat").alias("north"),
                               F.col("lon").alias("west"), F.col("lon").alias("east")))


def reached(links: DataFrame, extents: DataFrame) -> DataFrame:
    """The boxes of what each ``osm_id`` links ``to``."""
    return links.join(extents.withColumnRenamed("osm_id", "to"), "to").select("osm_id", *BOX)


def way_extents(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """A box per way around its nodes; ways without a known node have none."""
    links = ways.select("osm_id", F.explode(F.array_distinct("node_ids")).alias("to")).distinct()
    return merged(reached(links, nodes))


def relation_extents(relations: DataFrame, nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """A box per relation around all that it reaches through its members, at any depth.

    Relations may hold each other in circles. Every round takes links twice as long as the last
    one: with the boxes of all relations less than n steps away merged, links of n steps add those
    up to 2n - 1 steps away. A round that changes no box ends the search, as longer links then
    can't change one either.
    """
    members = relations.select("osm_id", F.explode("members").alias("m")).select(
        "osm_id", F.col("m.kind").alias("kind"), F.col("m.id").alias("to")).distinct()
    work = WorkFolder(relations.sparkSession, "relation-extents")

    def of_kind(kind: str) -> DataFrame:
        return members.where(F.col("kind") == kind).select("osm_id", "to")

    boxes = work.store(merged(reached(of_kind("N"), nodes).union(reached(of_kind("W"), ways))), "boxes-0")
    links = work.store(of_kind("R"), "links-0")
    n = 0
    while not links.isEmpty():
        n += 1
        wider = work.store(merged(boxes.union(reached(links, boxes))), f"boxes-{n}")
        changed, boxes = wider.subtract(boxes), wider
        if changed.isEmpty():
            break
        ahead = links.select(F.col("osm_id").alias("to"), F.col("to").alias("next"))
        links = work.store(links.join(ahead, "to").select("osm_id", F.col("next").alias("to")).distinct(), f"links-{n}")
    return boxes
