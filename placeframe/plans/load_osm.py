"""Load decoded extract nodes into the stored place table.

Plan: one staging job, a small key count, then two writes.

1. Join nodes with their file's support flag (the file table is broadcast
   after a size check) and drop nodes of files with unsupported required
   features.
2. Drop repeated deliveries: one row per distinct (osm_id, lat, lon, tags).
   The de-duplication is combined map-side, so a node delivered many times
   moves at most one row per task (exchange 1, hashed on the whole content, so
   even one id with very many versions spreads over tasks).
3. Classify into place rows (a narrow projection and generator) and stage
   them in the checkpoint folder, cutting lineage on shared storage.
4. Count rows per key (osm_id, osm_type, class) over the staged key columns,
   combined map-side (exchange 2, small rows); keys held more than once, and
   in append mode keys already stored, are refused. Adaptive execution
   broadcasts the refused keys when their measured size is small; beyond that
   the join shuffles and skewed partitions are split.
5. Accepted rows hold one row per key, so range-partitioning them by osm_id
   (exchange 3) cannot concentrate a hot id; each range is sorted, so Parquet
   min/max statistics prune id lookups. Refused rows go to the quarantine.

In append mode the new keys are checked against the stored table's key columns
with a semi-join that broadcasts the new side when it is small, so the stored
table is scanned, not shuffled.

Counts of rows read, rejected, repeated, written and quarantined are taken
with ``observe`` during the jobs that do the work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placeframe.operators.nodes import CONTENT, file_support
from placeframe.operators.places import node_coordinates, osm_places, place_columns
from placeframe.operators.quality import PLACE_KEY, lacks_required
from placeframe.operators.styles import Style
from placeframe.session import maybe_broadcast, remove_own_folder, scratch_path
from placeframe.sinks.tables import clustered, table_exists, write_table
from placeframe.sources.pbf import read_headers, read_pbf

PLACE_TABLE = "place"
CLUSTER_COLUMNS = ["osm_type", "osm_id"]


@dataclass
class LoadMetrics:
    rows_read: int = 0
    rows_rejected: int = 0
    rows_repeated: int = 0
    places_written: int = 0
    places_quarantined: int = 0

    def as_row(self) -> dict:
        return dict(self.__dict__)


def accepted_nodes(nodes: DataFrame, files: DataFrame) -> DataFrame:
    """Nodes with a ``_supported`` flag (nodes of unknown files count as supported)."""
    support = maybe_broadcast(file_support(files))
    return (nodes.join(support, "file_id", "left")
            .withColumn("_supported", F.coalesce(F.col("supported"), F.lit(True)))
            .drop("supported"))


def _stage_places(spark: SparkSession, flagged: DataFrame, style: Style | None,
                  axis_order: str, latlong: bool) -> tuple[str, LoadMetrics]:
    """Stage the place rows of supported, distinct nodes; ``flagged`` holds nodes
    (raw or decoded coordinates) with a ``_supported`` column."""
    obs_in, obs_ok, obs_distinct = Observation(), Observation(), Observation()
    flagged = flagged.observe(
        obs_in, F.count(F.lit(1)).alias("read"),
        F.sum(F.when(~F.col("_supported"), 1).otherwise(0)).alias("rejected"))
    ok = flagged.where(F.col("_supported"))
    if "lat" not in ok.columns:
        ok = node_coordinates(ok)
    ok = ok.select(*CONTENT).observe(obs_ok, F.count(F.lit(1)).alias("accepted"))
    distinct = ok.dropDuplicates(CONTENT).observe(obs_distinct,
                                                  F.count(F.lit(1)).alias("distinct"))
    path = scratch_path(spark, "place-stage")
    osm_places(distinct, style, axis_order, latlong).write.mode("errorifexists").parquet(path)
    read = obs_in.get
    return path, LoadMetrics(
        rows_read=read.get("read", 0) or 0,
        rows_rejected=read.get("rejected", 0) or 0,
        rows_repeated=(obs_ok.get.get("accepted", 0) or 0) - (obs_distinct.get.get("distinct", 0) or 0))


def stored_clashes(spark: SparkSession, staged: DataFrame, table: str) -> DataFrame:
    """Keys of ``staged`` already held by ``table``."""
    new_keys = staged.select(*PLACE_KEY).distinct()
    stored = spark.table(table).select(*PLACE_KEY)
    return stored.join(maybe_broadcast(new_keys), PLACE_KEY, "left_semi").distinct()


def load_osm(spark: SparkSession, nodes: DataFrame, files: DataFrame,
             table: str = PLACE_TABLE, quarantine_table: str | None = None,
             style: Style | None = None, axis_order: str = "lat_lon",
             create: bool = True, append: bool = False,
             latlong: bool = False) -> tuple[DataFrame, LoadMetrics]:
    """Load nodes into ``table``; returns (the stored table, metrics).

    In append mode, new rows whose key is already stored, or repeats within the
    new rows, are refused into the quarantine; stored rows never change and a
    missing table is created. With ``latlong`` the table holds latitude and
    longitude columns instead of point text.
    """
    return load_flagged_nodes(spark, accepted_nodes(nodes, files), table, quarantine_table,
                              style, axis_order, create, append, latlong)


def load_osm_files(spark: SparkSession, path: str, table: str = PLACE_TABLE,
                   quarantine_table: str | None = None, style: Style | None = None,
                   axis_order: str = "lat_lon", create: bool = True,
                   append: bool = False, latlong: bool = False,
                   tagged_only: bool = False) -> tuple[DataFrame, LoadMetrics]:
    """Load the nodes of the extract files under ``path`` into ``table``.

    Each file's header decides whether its nodes load (every required feature
    understood); otherwise the load is :func:`load_osm`'s. With ``tagged_only``
    nodes without tags, which never yield a place and are most nodes of real
    extracts, are dropped inside the decoding tasks before they reach the JVM;
    the read and repeat counts then count tagged nodes only.
    """
    nodes = read_pbf(spark, path, entities="N", tagged_only=tagged_only)
    support = read_headers(spark, path).select("path", F.col("supported").alias("_ok"))
    flagged = (nodes.join(maybe_broadcast(support), "path", "left")
               .withColumn("_supported", F.coalesce(F.col("_ok"), F.lit(False))))
    return load_flagged_nodes(spark, flagged, table, quarantine_table, style, axis_order,
                              create, append, latlong)


def load_flagged_nodes(spark: SparkSession, flagged: DataFrame, table: str = PLACE_TABLE,
                       quarantine_table: str | None = None, style: Style | None = None,
                       axis_order: str = "lat_lon", create: bool = True,
                       append: bool = False, latlong: bool = False
                       ) -> tuple[DataFrame, LoadMetrics]:
    """The load itself, over nodes carrying a ``_supported`` flag."""
    path, metrics = _stage_places(spark, flagged, style, axis_order, latlong)
    try:
        store_places(spark, spark.read.parquet(path), metrics, table, quarantine_table, create, append, latlong)
    finally:
        remove_own_folder(spark, path)
    return spark.table(table), metrics


def store_places(spark: SparkSession, staged: DataFrame, metrics: LoadMetrics, table: str,
                 quarantine_table: str | None = None, create: bool = True, append: bool = False,
                 latlong: bool = False) -> None:
    """Write staged place rows to ``table`` and those that break its rules to the quarantine.

    ``staged`` must be a written table, as it is read several times. Rows written
    and quarantined are added to ``metrics``.
    """
    quarantine_table = quarantine_table or f"{table}_quarantine"
    appending = append or not create
    refused_path = scratch_path(spark, "refused-keys")
    try:
        refused_keys = (staged.groupBy(*PLACE_KEY).agg(F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_n") > 1).select(*PLACE_KEY))
        if appending and table_exists(spark, table):
            refused_keys = refused_keys.unionByName(stored_clashes(spark, staged, table))
        # Stored before the table is written: read later, an append's own rows would count as clashes.
        refused_keys.distinct().withColumn("_refused", F.lit(True)).write.parquet(refused_path)
        refused_keys = spark.read.parquet(refused_path)
        # The refused side is an aggregate: adaptive execution broadcasts it once
        # its measured size is known to be small, and otherwise keeps a shuffled
        # join whose skewed partitions it splits.
        marked = staged.join(refused_keys, PLACE_KEY, "left")
        refused = F.col("_refused").isNotNull() | lacks_required(staged)
        obs_w, obs_q = Observation(), Observation()
        # Observed after the range exchange, whose sampling pass reads its input again.
        columns = place_columns(latlong)
        good = clustered(marked.where(~refused).select(*columns), ["osm_id"],
                         CLUSTER_COLUMNS).observe(obs_w, F.count(F.lit(1)).alias("n"))
        bad = marked.where(refused).select(*columns).observe(
            obs_q, F.count(F.lit(1)).alias("n"))
        # The table comes last: an append that fails before it can be repeated.
        write_table(bad, quarantine_table, create=not appending, append=appending)
        write_table(good, table, create=not appending, append=appending)
        metrics.places_written += obs_w.get.get("n", 0) or 0
        metrics.places_quarantined += obs_q.get.get("n", 0) or 0
    finally:
        remove_own_folder(spark, refused_path)
