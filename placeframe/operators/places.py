"""Nodes -> places.

Each node's tags are classified once (``_ct``: position, key, value, flags);
every output below is an array expression over that column, so the whole
node -> place step is one narrow projection plus a generator: no shuffle and
no Python.

Buckets: a tag with non-zero flags enters at most one bucket, tested in the
order with_name, with_name_key, main, fallback. Every main tag emits a row,
every with_name tag emits one if the node has a name, and the fallback
(``place=house`` if any tag is flagged house, else the first fallback tag)
emits only when the first three buckets are all empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeframe.functions.coordinates import point_ewkt, scale_coordinate
from placeframe.functions.maps import add_last_wins_maps
from placeframe.operators import styles as S
from placeframe.operators.tags import classified_tags

# Bucket codes.
B_NONE, B_WITH_NAME, B_WITH_NAME_KEY, B_MAIN, B_FALLBACK = 0, 1, 2, 3, 4

PLACE_COLUMNS = ["osm_id", "osm_type", "geometry", "class", "type", "admin_level",
                 "name", "address", "extratags"]
CT = "_ct"

# A well-formed admin_level value: optional sign, ASCII digits, nothing else.
ADMIN_LEVEL_RE = r"\A[+-]?[0-9]+\z"


def explode_structs(df: DataFrame, keep: list[str], arr: Column, marker: str) -> DataFrame:
    """One row per array element, dropping rows without elements.

    Uses ``inline_outer`` and a filter on a never-NULL generated field rather
    than ``inline``: for ``inline`` the optimizer adds ``size(arr) > 0`` and
    pushes it below the projection, which would evaluate the style expression
    twice per node.
    """
    return df.select(*keep, F.inline_outer(arr)).where(F.col(marker).isNotNull())


def _has(flags: Column, bit: int) -> Column:
    return (flags.bitwiseAND(F.lit(bit))) != 0


def bucket(flags: Column) -> Column:
    return (F.when(_has(flags, S.WITH_NAME), B_WITH_NAME)
            .when(_has(flags, S.WITH_NAME_KEY), B_WITH_NAME_KEY)
            .when(_has(flags, S.MAIN), B_MAIN)
            .when(_has(flags, S.FALLBACK), B_FALLBACK)
            .otherwise(B_NONE))


def node_coordinates(nodes: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` in degrees from raw block coordinates."""
    return (nodes
            .withColumn("lat", scale_coordinate(F.col("lat_raw"), F.col("granularity"),
                                                F.col("lat_offset")))
            .withColumn("lon", scale_coordinate(F.col("lon_raw"), F.col("granularity"),
                                                F.col("lon_offset"))))


def with_classified(nodes: DataFrame, style: S.Style | None = None) -> DataFrame:
    """Attach the classified tag array ``_ct`` (computed once per node row)."""
    style = style or S.default_style()
    return nodes.withColumn(CT, classified_tags(F.col("tags"), style))


def _entries(ct: Column, bit: int) -> Column:
    return F.transform(F.filter(ct, lambda x: _has(x["flags"], bit)),
                       lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value")))


def strip_address_prefix(key: Column) -> Column:
    """The key without one leading ``addr:`` or ``is_in:``."""
    return (F.when(key.startswith("addr:"), F.substring(key, 6, 1 << 30))
            .when(key.startswith("is_in:"), F.substring(key, 7, 1 << 30))
            .otherwise(key))


def address_entries(ct: Column) -> Column:
    """Address entries in tag order; per tag: address, then postcode, then country.

    Only tags carrying one of the three flags are expanded, so the per-tag
    candidate arrays are built for address tags alone.
    """
    wanted = S.ADDRESS | S.POSTCODE | S.COUNTRY

    def per_tag(x):
        k, v, f = x["key"], x["value"], x["flags"]
        cands = F.array(
            F.struct(strip_address_prefix(k).alias("key"), v.alias("value"),
                     _has(f, S.ADDRESS).alias("ok")),
            F.struct(F.lit("postcode").alias("key"), v.alias("value"),
                     _has(f, S.POSTCODE).alias("ok")),
            F.struct(F.lit("country").alias("key"), v.alias("value"),
                     (_has(f, S.COUNTRY) & (F.octet_length(v) == 2)).alias("ok")),
        )
        return F.transform(F.filter(cands, lambda e: F.coalesce(e["ok"], F.lit(False))),
                           lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return F.flatten(F.transform(F.filter(ct, lambda x: _has(x["flags"], wanted)), per_tag))


def admin_level(tags: Column) -> Column:
    """Last well-formed ``admin_level`` tag as a smallint, else 0 (style-independent)."""
    levels = F.filter(
        F.transform(tags, lambda t: F.when(
            (t["key"] == "admin_level") & t["value"].rlike(ADMIN_LEVEL_RE),
            t["value"].try_cast("smallint"))),
        lambda x: x.isNotNull())
    return F.coalesce(F.try_element_at(levels, F.lit(-1)), F.lit(0).cast("smallint"))


def has_name(ct: Column) -> Column:
    return F.exists(ct, lambda x: _has(x["flags"], S.NAME))


def _class_rows(tags: Column) -> Column:
    return F.transform(tags, lambda x: F.struct(x["pos"].alias("pos"), x["key"].alias("class"),
                                                x["value"].alias("type")))


def main_classes(ct: Column) -> Column:
    """(pos, class, type) of every main-bucket tag."""
    return _class_rows(F.filter(ct, lambda x: bucket(x["flags"]) == B_MAIN))


def named_classes(ct: Column) -> Column:
    """(pos, class, type) of every with_name-bucket tag, when the node has a name."""
    rows = _class_rows(F.filter(ct, lambda x: bucket(x["flags"]) == B_WITH_NAME))
    return F.when(has_name(ct), rows).otherwise(F.array().cast(rows_type()))


def rows_type() -> str:
    return "array<struct<pos:int,class:string,type:string>>"


def suppressed_classes(ct: Column) -> Column:
    """Class tags that emit nothing but block the fallback, with the reason."""
    named = has_name(ct)
    return F.transform(
        F.filter(ct, lambda x: (bucket(x["flags"]) == B_WITH_NAME_KEY)
                 | ((bucket(x["flags"]) == B_WITH_NAME) & ~named)),
        lambda x: F.struct(x["pos"].alias("pos"), x["key"].alias("class"),
                           x["value"].alias("type"),
                           F.when(bucket(x["flags"]) == B_WITH_NAME_KEY, F.lit("with_name_key"))
                           .otherwise(F.lit("unnamed")).alias("reason")))


def fallback_class(ct: Column) -> Column:
    """Zero or one (class, type): house, else the first fallback tag, only when the
    with_name, with_name_key and main buckets are all empty."""
    blocked = F.exists(ct, lambda x: bucket(x["flags"]).isin(B_WITH_NAME, B_WITH_NAME_KEY,
                                                             B_MAIN))
    house = F.exists(ct, lambda x: _has(x["flags"], S.HOUSE))
    first = F.try_element_at(F.filter(ct, lambda x: bucket(x["flags"]) == B_FALLBACK),
                             F.lit(1))
    typ = "array<struct<class:string,type:string>>"
    return (F.when(blocked, F.array().cast(typ))
            .when(house, F.array(F.struct(F.lit("place").alias("class"),
                                          F.lit("house").alias("type"))))
            .when(first.isNotNull(), F.array(F.struct(first["key"].alias("class"),
                                                      first["value"].alias("type"))))
            .otherwise(F.array().cast(typ)))


def place_classes(ct: Column) -> Column:
    """All (class, type) rows of a node: main, then named, then fallback."""
    def strip(rows):
        return F.transform(rows, lambda x: F.struct(x["class"].alias("class"),
                                                    x["type"].alias("type")))
    return F.concat(strip(main_classes(ct)), strip(named_classes(ct)), fallback_class(ct))


def place_columns(latlong: bool = False) -> list[str]:
    """Column order of the place table: a point, or latitude and longitude."""
    location = ["latitude", "longitude"] if latlong else ["geometry"]
    return ["osm_id", "osm_type", *location, "class", "type", "admin_level", "name", "address",
            "extratags"]


def osm_places(nodes: DataFrame, style: S.Style | None = None,
               axis_order: str = "lat_lon", latlong: bool = False) -> DataFrame:
    """Nodes (osm_id, coordinates, tags) -> place rows.

    Accepts raw node rows (``lat_raw`` ...) or decoded ones (``lat``/``lon``).
    Zero or more rows per node; all rows of a node share the location, admin
    level and the name, address and extratags maps (NULL when empty). The
    location is point text (``axis_order`` picks which coordinate comes first),
    or with ``latlong`` two double columns.
    """
    # A node without tags yields no row; dropping it first spares the per-tag
    # work, and the filter reaches the scan and any exchange below it.
    nodes = nodes.where(F.size("tags") > 0)
    if "lat" not in nodes.columns:
        nodes = node_coordinates(nodes)
    ct = F.col(CT)
    if latlong:
        location = [F.col("lat").alias("latitude"), F.col("lon").alias("longitude")]
    else:
        location = [point_ewkt(F.col("lat"), F.col("lon"), axis_order).alias("geometry")]
    names = [c for c in place_columns(latlong) if c not in ("osm_type", "class", "type")]
    staged = (with_classified(nodes.select("osm_id", "lat", "lon", "tags"), style)
              .select("osm_id", *location,
                      admin_level(F.col("tags")).alias("admin_level"),
                      place_classes(ct).alias("_classes"),
                      _entries(ct, S.NAME).alias("_name_entries"),
                      address_entries(ct).alias("_address_entries"),
                      _entries(ct, S.EXTRA).alias("_extra_entries")))
    staged = add_last_wins_maps(staged, {"name": F.col("_name_entries"),
                                         "address": F.col("_address_entries"),
                                         "extratags": F.col("_extra_entries")})
    rows = explode_structs(staged, names, F.col("_classes"), "class")
    return rows.withColumn("osm_type", F.lit("N")).select(*place_columns(latlong))


def place_part(nodes: DataFrame, part: str, style: S.Style | None = None) -> DataFrame:
    """One piece of the place computation, one row per node row (maps) or per
    class tag (classes). ``part`` names the piece."""
    ct = F.col(CT)
    base = with_classified(nodes.select("osm_id", "tags"), style)
    maps = {"names": ("name", _entries(ct, S.NAME)), "refs": ("refs", _entries(ct, S.REF)),
            "extratags": ("extratags", _entries(ct, S.EXTRA)),
            "address": ("address", address_entries(ct))}
    if part in maps:
        name, entries = maps[part]
        return add_last_wins_maps(base.select("osm_id", CT), {name: entries}).select(
            "osm_id", name)
    if part in ("postcode", "country"):
        addr = add_last_wins_maps(base.select("osm_id", CT), {"address": address_entries(ct)})
        return addr.select("osm_id", F.try_element_at(F.col("address"), F.lit(part)).alias(part))
    if part == "admin_level":
        return nodes.select("osm_id", admin_level(F.col("tags")).alias("admin_level"))
    if part == "main_classes":
        return explode_structs(base, ["osm_id"], main_classes(ct), "pos")
    if part == "named_classes":
        return explode_structs(base, ["osm_id"], named_classes(ct), "pos")
    if part == "suppressed_classes":
        return explode_structs(base, ["osm_id"], suppressed_classes(ct), "pos")
    if part == "fallback":
        return explode_structs(base, ["osm_id"], fallback_class(ct), "class")
    raise ValueError(f"unknown place part {part!r}")
