"""The nearest of many sites for every point, on a sphere.

Points and sites are put in cubic cells around the Earth's centre, so the poles and the 180th
meridian need no care. The search walks down the levels of that grid. On each level a cell that
holds points keeps the site cells that may hold the nearest site of one of its points: those not
farther away than the farthest corner of the closest one. No point is compared with sites beyond.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeframe.session import WorkFolder

EARTH_RADIUS_KM = 6371.0

# Sites a cell may hold before it is divided, levels taken at once, and the finest one (cells of 12 m).
CELL_SITES = 16
STEP = 2
FINEST_LEVEL = 20

AXIS_BITS = 21
AXES = ("x", "y", "z")
NO_SITES = "array<struct<id:bigint,lat:double,lon:double>>"


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance by the haversine formula.

    Differences are taken in whole millionths of a degree, so that sites placed evenly around a
    point are equally far from it.
    """
    turn = 360_000_000
    north = F.abs(F.round((lat_b - lat_a) * 1e6))
    east = F.abs(F.round((lon_b - lon_a) * 1e6)) % turn
    east = F.least(east, turn - east)

    def half_sine(micros: Column) -> Column:
        return F.pow(F.sin(F.radians(micros / 1e6) / 2), 2)

    a = half_sine(north) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(east)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def with_axes(df: DataFrame) -> DataFrame:
    """Add the place of ``lat`` and ``lon`` in a cube of side 1 around the sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    unit = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return df.withColumns({k: (v + 1) / 2 for k, v in unit.items()})


def cell(level: int) -> Column:
    """The grid cell of a row from :func:`with_axes`, as one number."""
    places = [F.least(F.floor(F.col(a) * 2**level), F.lit(2**level - 1)) for a in AXES]
    return reduce(lambda packed, place: F.shiftleft(packed, AXIS_BITS) + place, places).cast("bigint")


def cell_axes(packed: Column) -> list[Column]:
    return [F.shiftright(packed, AXIS_BITS * i).bitwiseAND(F.lit(2**AXIS_BITS - 1)) for i in (2, 1, 0)]


def squares(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [t * t for t in terms])


def within_reach(pairs: DataFrame, by: list[str], near: Column, far: Column) -> DataFrame:
    """The pairs of each point cell ``p`` that are not farther than its closest pair may be."""
    closest = Window.partitionBy(*by, "p")
    return (pairs.withColumns({"_near": near, "_far": far})
            .withColumn("_far", F.min("_far").over(closest))
            .where(F.col("_near") <= F.col("_far") * (1 + 1e-9)).drop("_near", "_far"))


def nearest_sites(points: DataFrame, sites: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``points`` with ``site_id`` and ``distance_km`` of the nearest site.

    ``points`` has ``lat`` and ``lon`` in degrees, ``sites`` also ``id``; with ``by``, only sites
    equal to the point in these columns count. Of equally near sites the lowest id wins. Both new
    columns are NULL for points without a place or without a site. Repeated points are kept.

    Keys with few sites bring these along whole. Keys with many, such as a name held by a large
    share of all places, are divided by cells, so no task receives all sites of a key.
    """
    by = list(by or [])
    work = WorkFolder(points.sparkSession, "nearest")
    site = F.struct("id", "lat", "lon")
    places = with_axes(sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                       .groupBy(*by, "lat", "lon").agg(F.min("id").alias("id")))
    found = with_axes(points)
    if by:
        sizes = places.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
        sized = work.store(places.join(sizes, by), "sites")
        few = (sized.where(F.col("_n") <= CELL_SITES).groupBy(*by)
               .agg(F.collect_list(site).alias("_few")))
        found = found.join(few, by, "left")
        places = sized.where(F.col("_n") > CELL_SITES)
    else:
        places = work.store(places, "sites")
        found = found.withColumn("_few", F.lit(None).cast(NO_SITES))

    whole = F.lit(0).cast("bigint")
    level, pairs = 0, places.select(*by, whole.alias("p"), whole.alias("s")).distinct()
    wanted = points.select(*by, "lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    if by:
        wanted = wanted.join(places.select(*by).distinct(), by, "left_semi")
    wanted = work.store(with_axes(wanted.distinct()), "points")

    def crowded() -> bool:
        held = places.groupBy(*by, cell(level)).agg(F.count(F.lit(1)).alias("n"))
        return not held.where(F.col("n") > CELL_SITES).isEmpty()

    while level < FINEST_LEVEL and crowded():
        finer = level + STEP
        inner = {k: df.select(*by, cell(level).alias(k), cell(finer).alias(f"{k}_in")).distinct()
                 for k, df in (("p", wanted), ("s", places))}
        pairs = (pairs.join(inner["p"], [*by, "p"]).join(inner["s"], [*by, "s"])
                 .select(*by, F.col("p_in").alias("p"), F.col("s_in").alias("s")))
        apart = [F.abs(a - b) for a, b in zip(cell_axes(F.col("p")), cell_axes(F.col("s")))]
        pairs = work.store(within_reach(pairs, by, squares([F.greatest(d - 1, F.lit(0)) for d in apart]),
                                        squares([d + 1 for d in apart])), f"level-{finer}")
        level = finer

    side = 1 / 2**level
    low = [a * side for a in cell_axes(F.col("p"))]
    outside = [F.greatest(lo - F.col(a), F.col(a) - lo - side, F.lit(0.0)) for lo, a in zip(low, AXES)]
    across = [F.greatest(F.abs(F.col(a) - lo), F.abs(F.col(a) - lo - side)) for lo, a in zip(low, AXES)]
    candidates = within_reach(pairs.join(places.withColumn("s", cell(level)), [*by, "s"]),
                              by, squares(outside), squares(across))
    many = work.store(candidates.groupBy(*by, "p").agg(F.collect_list(site).alias("_many")), "candidates")
    for name in ("points", *(f"level-{n}" for n in range(STEP, level + 1, STEP))):
        work.remove(name)
    found = found.withColumn("p", cell(level)).join(many, [*by, "p"], "left")
    best = F.array_min(F.transform(F.coalesce("_few", "_many"), lambda s: F.struct(
        distance_km(F.col("lat"), F.col("lon"), s["lat"], s["lon"]).alias("km"), s["id"].alias("id"))))
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return (found.withColumn("_best", F.when(placed, best))
            .select(*points.columns, F.col("_best.id").alias("site_id"), F.col("_best.km").alias("distance_km")))
