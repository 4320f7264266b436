"""Keep a stored place table up to date with map change files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeframe.operators.places import osm_places, place_columns
from placeframe.operators.quality import PLACE_KEY, lacks_required
from placeframe.operators.styles import Style
from placeframe.session import WorkFolder
from placeframe.sinks.tables import PART, create_parted_table, part_of, parts_of, replace_parts, write_table
from placeframe.sources.tables import TAGS

CHANGES = f"osm_id bigint, version int, action string, lat double, lon double, tags {TAGS}"
UPDATED_TABLE = "place_updated"


def latest_changes(changes: DataFrame) -> DataFrame:
    """The entry of the highest version of each node, whatever their order and number."""
    content = [c for c in changes.columns if c not in ("osm_id", "version")]
    return (changes.groupBy("osm_id").agg(F.max(F.struct("version", *content)).alias("last"))
            .select("osm_id", *(F.col(f"last.{c}").alias(c) for c in content)))


def apply_changes(spark: SparkSession, changes: DataFrame, table: str, style: Style | None = None,
                  axis_order: str = "lat_lon") -> DataFrame:
    """Apply changes of nodes to a place table made by ``create_parted_table``; returns the table.

    ``changes`` has the columns of :data:`CHANGES`; ``action`` is ``create``, ``modify`` or
    ``delete``. A changed node loses its stored rows and, unless deleted, gets those of its new
    content. Of these, rows with a NULL where the table allows none or with a repeated key go to
    ``<table>_quarantine``. Applying the same changes again leaves the same table.

    Only parts of the table that hold a changed node are read and rewritten.
    """
    parts = parts_of(spark, table)
    work = WorkFolder(spark, "changes")
    try:
        last = work.store(latest_changes(changes), "latest")
        places = osm_places(last.where("action != 'delete'"), style, axis_order)
        new = work.store(places.join(places.groupBy(*PLACE_KEY).agg(F.count(F.lit(1)).alias("_n")),
                                     PLACE_KEY, "left"), "places")
        refused = lacks_required(new) | (F.col("_n") > 1)
        touched = [r[0] for r in last.select(part_of(F.col("osm_id"), parts)).distinct().collect()]
        changed = last.select("osm_id", F.lit("N").alias("osm_type"))
        kept = spark.table(table).where(F.col(PART).isin(touched)).join(changed, ["osm_id", "osm_type"], "left_anti")
        columns = place_columns()
        rows = work.store(kept.select(*columns, PART).union(
            new.where(~refused).select(*columns, part_of(F.col("osm_id"), parts).alias(PART)))
            .repartitionByRange(PART, "osm_id").sortWithinPartitions(PART, "osm_id"), "rows")
        write_table(new.where(refused).select(*columns), f"{table}_quarantine")
        replace_parts(rows, table, touched)
    finally:
        work.remove()
    return spark.table(table).select(*columns)


def update_places(spark: SparkSession, places: DataFrame, changes: DataFrame, table: str = UPDATED_TABLE,
                  parts: int = 64) -> DataFrame:
    """Store ``places`` as an updatable table and apply ``changes`` to it."""
    create_parted_table(places, table, "osm_id", parts)
    return apply_changes(spark, changes, table)


def place_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """What an update did to a place table: one row per key that was added, removed or changed.

    ``change`` says which; the other columns hold the row as it is afterwards, or NULL if it was
    removed. Maps are alike if they hold the same entries in any order.
    """
    content = [c for c in place_columns() if c not in PLACE_KEY]
    maps = {f.name for f in after.schema if f.dataType.typeName() == "map"}

    def rows(df: DataFrame, name: str) -> DataFrame:
        same = F.struct(*(F.array_sort(F.map_entries(c)).alias(c) if c in maps else F.col(c) for c in content))
        return df.select(*PLACE_KEY, F.struct(*content).alias(name), same.alias(f"{name}_same"))

    both = rows(before, "old").join(rows(after, "new"), PLACE_KEY, "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old_same").eqNullSafe(F.col("new_same")), "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*PLACE_KEY, "change", *(F.col(f"new.{c}").alias(c) for c in content)))
