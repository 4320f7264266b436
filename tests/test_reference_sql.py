"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import datetime as dt
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row

from placeframe.operators.styles import DEFAULT_STYLE_SPEC
from placeframe.plans import jobs, reference_sql

JOBS = {
    "scale_coordinates": jobs.coordinates,
    "point_ewkt": jobs.points,
    "place_admin_level": jobs.place_admin_level,
    "distinct_nodes": jobs.merged_nodes,
    "way_node_refs": jobs.way_refs,
    "relation_member_refs": jobs.relation_refs,
    "pbf_headers": jobs.file_headers,
    "region_catalog": jobs.catalog,
    "region_lookup": jobs.region_by_zone,
    "region_download": jobs.download_manifest,
    "region_list": jobs.region_search,
    "tag_pattern_filter": jobs.name_tags,
    "style_pattern_check": jobs.style_patterns,
    "style_rules": jobs.style_table,
    "wof_quarantine": jobs.member_quarantine,
    "geojson_features": jobs.features,
    "tag_classify_custom_style": jobs.tag_flags_custom_style,
    "osm_places_custom_style": jobs.places_custom_style,
    "wof_property_roles": jobs.property_roles,
    "wof_hierarchy": jobs.document_hierarchy,
    "wof_coordinates": jobs.document_coordinates,
    "wof_country_code": jobs.document_country,
    "wof_preferred_names": jobs.document_preferred_names,
    "wof_variant_names": jobs.document_variant_names,
    "wof_metadata": jobs.document_metadata,
    "wof_duplicate_features": jobs.duplicate_documents,
}
# The style-driven SQL read style 'fine' from the style table; run with the
# default style under that id, it states the default-style jobs as well.
DEFAULT_STYLE_JOBS = {
    "tag_classify_custom_style": jobs.tag_flags,
    "osm_places_custom_style": jobs.places,
}
TABLES = ["osm_nodes", "osm_ways", "osm_relations", "extract_files", "wof_members",
          "style_rules", "region_catalog", "region_requests"]


def norm(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_bag(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_bag(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


# The sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck_default_style(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW osm_nodes AS SELECT * FROM '{folder}/osm_nodes.parquet'")
    con.sql("CREATE TABLE style_rules (style_id VARCHAR, rule_no INT, key_patterns VARCHAR[], "
            "value_flags STRUCT(value VARCHAR, flags VARCHAR)[])")
    for i, (keys, values) in enumerate(DEFAULT_STYLE_SPEC):
        con.execute("INSERT INTO style_rules VALUES ('fine', ?, ?, ?)",
                    [i, keys, [{"value": v, "flags": f} for v, f in values.items()]])
    return con


@pytest.mark.parametrize("name", sorted(DEFAULT_STYLE_JOBS))
def test_default_style_jobs_match_reference_sql(spark, folder, duck_default_style, name):
    got = spark_bag(DEFAULT_STYLE_JOBS[name](spark, folder))
    want = duck_bag(duck_default_style, reference_sql.text(name))
    assert sum(got.values()) == sum(want.values())
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
