"""Configuration files: tag style files and the extract catalog file.

Both are single JSON documents of configuration size (tens of rules, a few
thousand regions), so each file is parsed by one task with ``multiLine`` /
``wholetext`` reads; what comes out has the shape of the ``style_rules`` and
``region_catalog`` tables, so the same operators apply to files and tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A style file: a JSON array of rules {"keys": [patterns], "values": {value: flags}},
# in priority order; value "" is the rule's default.
STYLE_FILE_SCHEMA = "array<struct<keys:array<string>,values:map<string,string>>>"

# A catalog file: a GeoJSON FeatureCollection whose feature properties hold the
# region id, parent, name, ISO 3166-1 alpha-2 codes and download URLs.
CATALOG_FILE_SCHEMA = (
    "type string, features array<struct<type:string,properties:struct<"
    "id:string,parent:string,name:string,`iso3166-1:alpha2`:array<string>,"
    "urls:struct<pbf:string,bz2:string>>>>")


def read_style_files(spark: SparkSession, path: str) -> DataFrame:
    """Style files under ``path`` as style-table rows; the style id is the file name
    without its extension. A file that is not a JSON array of rules fails the read."""
    text = spark.read.text(path, wholetext=True)
    rules = F.from_json(F.col("value"), STYLE_FILE_SCHEMA, {"mode": "FAILFAST"})
    name = F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.[^./]*)?$", 1)
    return (text.select(F.url_decode(name).alias("style_id"),
                        F.posexplode(rules).alias("rule_no", "rule"))
            .select("style_id", F.col("rule_no").cast("int").alias("rule_no"),
                    F.coalesce("rule.keys", F.array().cast("array<string>")).alias("key_patterns"),
                    F.transform(F.map_entries(F.coalesce(
                        "rule.values", F.create_map().cast("map<string,string>"))),
                        lambda e: F.struct(e["key"].alias("value"), e["value"].alias("flags")))
                    .alias("value_flags")))


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """The catalog file as catalog-table rows: one per feature, in file order."""
    doc = spark.read.schema(CATALOG_FILE_SCHEMA).option("multiLine", True).option(
        "mode", "FAILFAST").json(path)
    return (doc.select(F.posexplode("features").alias("position", "f"))
            .select(F.col("position").cast("int").alias("position"),
                    F.col("f.properties.id").alias("region_id"),
                    F.col("f.properties.parent").alias("parent"),
                    F.col("f.properties.name").alias("name"),
                    F.col("f.properties.`iso3166-1:alpha2`").alias("country_codes"),
                    F.col("f.properties.urls.pbf").alias("pbf_url"),
                    F.col("f.properties.urls.bz2").alias("bz2_url")))
