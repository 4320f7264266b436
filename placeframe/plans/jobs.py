"""Runnable jobs over a folder of raw input tables.

Each function takes a SparkSession and the folder holding the loader's input
tables (``osm_nodes.parquet``, ``wof_members.parquet`` ...) and returns the
job's result as a DataFrame. They are thin: the work lives in
``placeframe.operators``, ``placeframe.sinks`` and the load plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeframe.functions.coordinates import point_ewkt
from placeframe.functions.maps import map_to_json
from placeframe.functions.ids import with_surrogate_id
from placeframe.operators import places as P
from placeframe.operators import regions as R
from placeframe.operators import styles as S
from placeframe.operators import wof as W
from placeframe.operators.arrivals import before_median
from placeframe.operators.directory import match_records, nearest_settlements
from placeframe.operators.nodes import distinct_nodes, file_support
from placeframe.operators.quality import key_violations
from placeframe.operators.refs import relation_member_refs, way_node_refs
from placeframe.operators.tags import tag_classify, tag_pattern_filter
from placeframe.plans.load_osm import CLUSTER_COLUMNS, load_osm
from placeframe.plans.load_shapes import load_shapes
from placeframe.plans.load_wof import load_wof
from placeframe.session import warehouse_root
from placeframe.sinks.copy_lines import place_lines, record_lines
from placeframe.sinks.tables import clustered, write_table, write_text_lines
from placeframe.sources.tables import read_table

# Key patterns of the name-tag filter job.
NAME_PATTERNS = ["name", "name:*", "*source"]
# Style of the custom-style jobs.
CUSTOM_STYLE = "fine"


def nodes_of(spark: SparkSession, folder: str) -> DataFrame:
    """The node table, spread over the cores when it arrives in fewer partitions."""
    return read_table(spark, folder, "osm_nodes", spread=True)


def members_of(spark: SparkSession, folder: str) -> DataFrame:
    """The bundle-member table, spread over the cores when it arrives in fewer partitions."""
    return read_table(spark, folder, "wof_members", spread=True)


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    """Members a load uses (regular ``*geojson`` files with valid JSON), parsed."""
    return W.document_rows(members_of(spark, folder))


def export_path(spark: SparkSession, name: str) -> str:
    """Folder below the warehouse where text exports of ``name`` are written."""
    return f"{warehouse_root(spark)}/exports/{name}"


# ---- nodes -> places -------------------------------------------------------

def places(spark: SparkSession, folder: str) -> DataFrame:
    """Place rows of every node row (repeats kept), default style, latitude first."""
    return P.osm_places(nodes_of(spark, folder))


def places_lon_lat(spark: SparkSession, folder: str) -> DataFrame:
    """Place rows with longitude-first points."""
    return P.osm_places(nodes_of(spark, folder), axis_order="lon_lat")


def custom_style(spark: SparkSession, folder: str) -> S.Style:
    """The style named ``fine`` from the style table (refused when invalid)."""
    return S.load_style(read_table(spark, folder, "style_rules"), CUSTOM_STYLE)


def places_custom_style(spark: SparkSession, folder: str) -> DataFrame:
    """Place rows classified with a style taken from the style table."""
    return P.osm_places(nodes_of(spark, folder), style=custom_style(spark, folder))


def _part(name):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return P.place_part(nodes_of(spark, folder), name)
    job.__name__ = f"place_{name}"
    job.__doc__ = f"Per-node place piece: {name}."
    return job


place_names = _part("names")
place_refs = _part("refs")
place_address = _part("address")
place_postcode = _part("postcode")
place_country = _part("country")
place_extratags = _part("extratags")
place_admin_level = _part("admin_level")
place_main_classes = _part("main_classes")
place_named_classes = _part("named_classes")
place_suppressed_classes = _part("suppressed_classes")
place_fallback = _part("fallback")


def name_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags whose key matches the name patterns, per node row."""
    return tag_pattern_filter(nodes_of(spark, folder), NAME_PATTERNS)


def tag_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag bits of every node tag under the default style."""
    return tag_classify(nodes_of(spark, folder), S.default_style())


def tag_flags_custom_style(spark: SparkSession, folder: str) -> DataFrame:
    """Flag bits of every node tag under a style from the style table."""
    return tag_classify(nodes_of(spark, folder), custom_style(spark, folder))


def style_table(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed style entries with flag bits."""
    return S.style_entries(read_table(spark, folder, "style_rules"))


def style_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of every key pattern and whether each style is valid."""
    return S.pattern_check(read_table(spark, folder, "style_rules"))


def coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Degrees of every node row."""
    return P.node_coordinates(nodes_of(spark, folder)).select("osm_id", "lat", "lon")


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Point text of every node row in both axis orders."""
    n = P.node_coordinates(nodes_of(spark, folder))
    return n.select("osm_id", point_ewkt(F.col("lat"), F.col("lon"), "lat_lon").alias("lat_lon"),
                    point_ewkt(F.col("lat"), F.col("lon"), "lon_lat").alias("lon_lat"))


def place_json(spark: SparkSession, folder: str) -> DataFrame:
    """Place maps rendered as JSON text."""
    p = places(spark, folder)
    return p.select("osm_id", "class", map_to_json(F.col("name")).alias("name_json"),
                    map_to_json(F.col("address")).alias("address_json"),
                    map_to_json(F.col("extratags")).alias("extratags_json"))


def merged_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct node content across overlapping and repeated files."""
    return distinct_nodes(nodes_of(spark, folder))


def way_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Node references of every way with their position and whether a node row holds them."""
    return way_node_refs(read_table(spark, folder, "osm_ways"),
                         read_table(spark, folder, "osm_nodes"))


def relation_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every relation with their position, kind and role."""
    return relation_member_refs(read_table(spark, folder, "osm_relations"))


def place_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Place-table key and NOT NULL violations of the place rows."""
    return key_violations(places(spark, folder))


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One header row per extract file: bbox in degrees, features, replication state, support."""
    files = read_table(spark, folder, "extract_files")

    def deg(c):
        return F.col(c).cast("double") * F.lit(1e-9)
    return file_support(files, keep=files.columns).select(
        "file_id", "file_name", deg("bbox_left").alias("left"), deg("bbox_right").alias("right"),
        deg("bbox_top").alias("top"), deg("bbox_bottom").alias("bottom"),
        "required_features", "optional_features", "writer", "source", "replication_time",
        "sequence", "replication_url", "supported")


# ---- catalog ---------------------------------------------------------------

def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned catalog in catalog order (a configuration-sized table)."""
    return R.clean_catalog(read_table(spark, folder, "region_catalog")).select(
        "position", "region_id", "parent", "name", "country_codes", "pbf_url",
        "bz2_url").orderBy("position")


def region_search(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows matching each list request's term, ignoring case."""
    matches, _errors = R.region_list(read_table(spark, folder, "region_requests"),
                                     read_table(spark, folder, "region_catalog"))
    return matches


def region_search_errors(spark: SparkSession, folder: str) -> DataFrame:
    """List requests with a NULL or empty term, reported as errors."""
    _matches, errors = R.region_list(read_table(spark, folder, "region_requests"),
                                     read_table(spark, folder, "region_catalog"))
    return errors


def region_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """For each download request, the first catalog row whose id equals the zone."""
    return R.region_lookup(read_table(spark, folder, "region_requests"),
                           read_table(spark, folder, "region_catalog"))


def download_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """File name, URL and status for each download request."""
    return R.region_download(read_table(spark, folder, "region_requests"),
                             read_table(spark, folder, "region_catalog"))


# ---- place documents -------------------------------------------------------

def features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature id, ordered property keys and a corrupt flag per document member."""
    return W.geojson_features(members_of(spark, folder))


def property_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role and language of every property of every document."""
    return W.property_roles(documents_of(spark, folder))


def document_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Own id and the six ancestor ids of every document."""
    return W.hierarchy(documents_of(spark, folder))


def document_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """First non-zero numeric latitude and longitude of every document."""
    return W.coordinates(documents_of(spark, folder))


def document_country(spark: SparkSession, folder: str) -> DataFrame:
    """First non-empty country string of every document ('' when none)."""
    return W.country_code(documents_of(spark, folder))


def document_preferred_names(spark: SparkSession, folder: str) -> DataFrame:
    """Language -> preferred name of every document."""
    return W.preferred_names(documents_of(spark, folder))


def document_variant_names(spark: SparkSession, folder: str) -> DataFrame:
    """Language -> variant name of every document."""
    return W.variant_names(documents_of(spark, folder))


def document_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining string properties of every document."""
    return W.metadata(documents_of(spark, folder))


def _records(spark, folder, latlong=False, metadata=False, keep=None):
    recs = W.wof_records(documents_of(spark, folder), latlong, metadata, keep)
    return with_surrogate_id(recs, "id")


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Place records, default layout (point text, no metadata)."""
    r = _records(spark, folder)
    return r.select(*W.RECORD_COLUMNS, "geometry")


def records_latlong(spark: SparkSession, folder: str) -> DataFrame:
    """Place records with latitude and longitude columns instead of a point."""
    r = _records(spark, folder, latlong=True)
    return r.select(*W.RECORD_COLUMNS, "latitude", "longitude")


def records_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Place records with the metadata map before the point."""
    r = _records(spark, folder, metadata=True)
    return r.select(*W.RECORD_COLUMNS, "metadata", "geometry")


def record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Feature id and unique surrogate id of every place record."""
    return _records(spark, folder).select("wof_id", "id")


def member_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Members a record load cannot use, with the reason."""
    return W.quarantine(members_of(spark, folder))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Feature ids held by more than one record, with the archives holding them."""
    recs = W.wof_records(documents_of(spark, folder), keep=["archive"])
    return W.duplicate_features(recs)


# ---- loads and sinks -------------------------------------------------------

def load_places(spark: SparkSession, folder: str) -> DataFrame:
    """Create the stored place table from every node file; return it."""
    table, _m = load_osm(spark, read_table(spark, folder, "osm_nodes"),
                         read_table(spark, folder, "extract_files"))
    return table


def load_places_append(spark: SparkSession, folder: str) -> DataFrame:
    """Build the place table from the nodes that arrived before the median arrival
    time, then append the later ones; keys already stored are refused."""
    nodes = read_table(spark, folder, "osm_nodes")
    files = read_table(spark, folder, "extract_files")
    early = before_median(nodes)
    load_osm(spark, nodes.where(early), files, create=True)
    table, _m = load_osm(spark, nodes.where(~early), files, append=True)
    return table


def load_places_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Create the place table from every node file; return the rows it refused
    (keys held by more than one place row)."""
    load_osm(spark, read_table(spark, folder, "osm_nodes"),
             read_table(spark, folder, "extract_files"))
    return spark.table("place_quarantine")


def load_ways_and_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Create a stored place table of every way and relation; return it."""
    table, _m = load_shapes(spark, *(read_table(spark, folder, name) for name in (
        "osm_nodes", "osm_ways", "osm_relations", "extract_files")))
    return table


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts observed during one place-table load."""
    _t, m = load_osm(spark, read_table(spark, folder, "osm_nodes"),
                     read_table(spark, folder, "extract_files"))
    return spark.createDataFrame(
        [m.as_row()], "rows_read bigint, rows_rejected bigint, rows_repeated bigint, "
        "places_written bigint, places_quarantined bigint")


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    """Create the stored place-record table from every bundle member; return it."""
    table, _c = load_wof(spark, members_of(spark, folder))
    return table


def load_records_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Create the place-record table; return the documents it refused, with the reason."""
    load_wof(spark, members_of(spark, folder))
    return spark.table("planet_data_quarantine")


def load_records_append(spark: SparkSession, folder: str) -> DataFrame:
    """Build the place-record table from members that arrived before the median
    arrival time, then append the later ones with ids above the stored maximum."""
    members = members_of(spark, folder)
    early = before_median(read_table(spark, folder, "wof_members"))
    load_wof(spark, members.where(early), create=True)
    table, _c = load_wof(spark, members.where(~early), append=True)
    return table


def write_then_append(spark: SparkSession, folder: str) -> DataFrame:
    """Write place rows to ``gazetteer.place`` in create mode, append them again, read back."""
    p = places(spark, folder)
    write_table(p, "gazetteer.place", create=True)
    write_table(p, "gazetteer.place", append=True)
    return spark.table("gazetteer.place")


def clustered_places(spark: SparkSession, folder: str) -> DataFrame:
    """Place rows written range-partitioned and sorted by (osm_type, osm_id)."""
    write_table(clustered(places(spark, folder), CLUSTER_COLUMNS, spread_ties=True),
                "place_clustered")
    return spark.table("place_clustered")


def place_copy_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load lines of the place rows, written to an export folder."""
    path = export_path(spark, "place_copy_lines")
    write_text_lines(place_lines(places(spark, folder)), path)
    return read_lines(spark, path, "osm_id")


def record_copy_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load lines of the place records, written to an export folder."""
    path = export_path(spark, "wof_copy_lines")
    write_text_lines(record_lines(records(spark, folder)), path)
    return read_lines(spark, path, "wof_id")


def read_lines(spark: SparkSession, path: str, id_name: str) -> DataFrame:
    """Read written bulk-load lines back, with the leading id field beside each line."""
    t = spark.read.text(path)
    return t.select(F.split_part(F.col("value"), F.lit("|"), F.lit(1)).cast("bigint")
                    .alias(id_name), F.col("value").alias("line"))


# ---- completing the stored directories ---------------------------------------

def settlement_of_places(spark: SparkSession, folder: str) -> DataFrame:
    """Load the place table, then find the nearest named settlement of every other place."""
    return nearest_settlements(load_places(spark, folder))


def places_of_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load both directories, then link every place record to the nearest place that shares a name."""
    return match_records(load_records(spark, folder), load_places(spark, folder))
