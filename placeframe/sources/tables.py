"""Declared schemas of the loader's raw input tables and their readers.

Nothing is inferred: every reader passes its schema, so a stray file cannot
change column types, and Parquet scans prune to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TAGS = "array<struct<key:string,value:string>>"

SCHEMAS = {
    "osm_nodes": (
        "osm_id bigint, extract_id string, file_id bigint, block_no int, dense boolean, "
        "granularity int, lat_offset bigint, lon_offset bigint, lat_raw bigint, lon_raw bigint, "
        f"tags {TAGS}, arrived_at timestamp"
    ),
    "osm_ways": (
        f"osm_id bigint, extract_id string, file_id bigint, tags {TAGS}, "
        "node_ids array<bigint>, arrived_at timestamp"
    ),
    "osm_relations": (
        f"osm_id bigint, extract_id string, file_id bigint, tags {TAGS}, "
        "members array<struct<id:bigint,kind:string,role:string>>, arrived_at timestamp"
    ),
    "extract_files": (
        "file_id bigint, extract_id string, file_name string, bbox_left bigint, bbox_right bigint, "
        "bbox_top bigint, bbox_bottom bigint, required_features array<string>, "
        "optional_features array<string>, writer string, source string, "
        "replication_time timestamp, sequence bigint, replication_url string"
    ),
    "wof_members": (
        "archive string, member string, member_kind string, content string, arrived_at timestamp"
    ),
    "style_rules": (
        "style_id string, rule_no int, key_patterns array<string>, "
        "value_flags array<struct<value:string,flags:string>>"
    ),
    "region_catalog": (
        "position int, region_id string, parent string, name string, "
        "country_codes array<string>, pbf_url string, bz2_url string"
    ),
    "region_requests": (
        "request_id bigint, requested_at timestamp, command string, term string, "
        "zone string, format string"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    With ``spread``, an input that arrives in fewer scan partitions than the
    cluster has cores (one small file, one row group) is spread round-robin so
    CPU-heavy per-row work uses every core. Large inputs already scan in many
    partitions and are left untouched, so no shuffle is added at scale.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
