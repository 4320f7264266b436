"""Way and relation references in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def way_node_refs(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per (way row, position) with the node id and whether any file holds it.

    Node ids are de-duplicated (combined map-side) before the join, so the
    known-node side is one row per id; both sides shuffle on the node id.
    """
    refs = ways.select(F.col("osm_id").alias("way_id"),
                       F.posexplode("node_ids").alias("pos", "node_id"))
    known = nodes.select(F.col("osm_id").alias("node_id")).distinct() \
        .withColumn("node_known", F.lit(True))
    return (refs.join(known, "node_id", "left")
            .select("way_id", "pos", "node_id",
                    F.coalesce("node_known", F.lit(False)).alias("node_known")))


def relation_member_refs(relations: DataFrame) -> DataFrame:
    """One row per (relation row, member position): member id, kind and role as stored."""
    return (relations
            .select(F.col("osm_id").alias("relation_id"),
                    F.posexplode("members").alias("pos", "m"))
            .select("relation_id", "pos", F.col("m.id").alias("member_id"),
                    F.col("m.kind").alias("kind"), F.col("m.role").alias("role")))
