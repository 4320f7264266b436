"""Completing stored places from one another and from the place records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeframe.functions.coordinates import point_degrees
from placeframe.operators.nearest import nearest_sites

SETTLEMENT_TYPES = ["city", "town", "village", "hamlet"]


def with_degrees(places: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` of the stored point."""
    lat, lon = point_degrees(F.col("geometry"))
    return places.withColumns({"lat": lat, "lon": lon})


def is_settlement() -> Column:
    named = (F.col("class") == "place") & F.col("type").isin(SETTLEMENT_TYPES) & F.col("name").isNotNull()
    return F.coalesce(named, F.lit(False))


def nearest_settlements(places: DataFrame) -> DataFrame:
    """The nearest named city, town, village or hamlet of every other place row.

    One row per place row that is no settlement itself: ``osm_id``, ``class``, ``settlement_id``,
    ``settlement_name`` and ``distance_km``; the last three are NULL if there is no settlement.
    """
    placed = with_degrees(places)
    settlements = placed.where(is_settlement())
    found = nearest_sites(placed.where(~is_settlement()).select("osm_id", "class", "lat", "lon"),
                          settlements.select(F.col("osm_id").alias("id"), "lat", "lon"))
    names = settlements.select(F.col("osm_id").alias("site_id"), F.col("name").alias("settlement_name"))
    return found.join(names, "site_id", "left").select(
        "osm_id", "class", F.col("site_id").alias("settlement_id"), "settlement_name", "distance_km")


def folded_name(name: Column) -> Column:
    """How names are compared: without outer spaces, in lower case, with one form of sigma.
    NULL if nothing is left."""
    return F.nullif(F.translate(F.lower(F.trim(name)), "ς", "σ"), F.lit(""))


def with_names(df: DataFrame, keep: list[str], *maps: str) -> DataFrame:
    """``keep`` and one row per distinct folded ``name`` among the values of the ``maps``."""
    none = F.array().cast("array<string>")
    values = F.concat(*(F.coalesce(F.map_values(m), none) for m in maps))
    names = F.array_distinct(F.transform(values, folded_name))
    return df.select(*keep, F.explode(names).alias("name")).where(F.col("name").isNotNull())


def match_records(records: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest place that shares a name with each place record.

    ``records`` has ``id`` (unique), ``wof_id``, its two name maps and ``geometry``. Returns one row
    per record: ``wof_id``, ``osm_id`` and ``distance_km``, both NULL without a point or a match.
    """
    named = with_names(with_degrees(records), ["id", "lat", "lon"], "preferred_names", "variant_names")
    sites = with_names(with_degrees(places), [F.col("osm_id").alias("id"), "lat", "lon"], "name")
    found = nearest_sites(named.where("lat IS NOT NULL AND lon IS NOT NULL"), sites, by=["name"])
    best = (found.where(F.col("site_id").isNotNull()).groupBy("id")
            .agg(F.min(F.struct("distance_km", "site_id")).alias("best")))
    return records.select("id", "wof_id").join(best, "id", "left").select(
        "wof_id", F.col("best.site_id").alias("osm_id"), F.col("best.distance_km").alias("distance_km"))
