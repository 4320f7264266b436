"""Coordinate scaling and point text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block defaults of the extract format: granularity in nanodegrees, offsets.
DEFAULT_GRANULARITY = 100
DEFAULT_OFFSET = 0
NANO = 1e-9


def scale_coordinate(raw: Column, granularity: Column, offset: Column) -> Column:
    """Degrees from a raw block coordinate.

    The sum ``offset + granularity * raw`` is formed exactly in 64-bit integers,
    then converted to double and *multiplied* by 1e-9 (dividing by 1e9 can
    round differently).
    """
    g = F.coalesce(granularity.cast("bigint"), F.lit(DEFAULT_GRANULARITY).cast("bigint"))
    o = F.coalesce(offset, F.lit(DEFAULT_OFFSET).cast("bigint"))
    return (o + g * raw).cast("double") * F.lit(NANO)


def six_decimals(x: Column) -> Column:
    """Exactly six decimals, correctly rounded, no exponent and no grouping."""
    return F.regexp_replace(F.format_number(x, 6), ",", "")


def point_ewkt(lat: Column, lon: Column, axis_order: str = "lat_lon") -> Column:
    """``SRID=4326;POINT(a b)`` text; NULL when either coordinate is missing.

    ``axis_order="lat_lon"`` writes latitude first, as the stored place tables
    have it; ``"lon_lat"`` writes longitude first, as spatial databases read it.
    """
    if axis_order == "lat_lon":
        first, second = lat, lon
    elif axis_order == "lon_lat":
        first, second = lon, lat
    else:
        raise ValueError(f"axis_order must be 'lat_lon' or 'lon_lat', not {axis_order!r}")
    return F.concat(F.lit("SRID=4326;POINT("), six_decimals(first), F.lit(" "),
                    six_decimals(second), F.lit(")"))


def point_degrees(geometry: Column) -> tuple[Column, Column]:
    """Latitude and longitude of latitude-first point text; NULL for anything else."""
    inside = F.regexp_extract(geometry, r"POINT\((\S+) (\S+)\)", 0)
    numbers = F.split(F.regexp_replace(inside, r"POINT\(|\)", ""), " ")
    return tuple(F.try_element_at(numbers, F.lit(i)).try_cast("double") for i in (1, 2))
