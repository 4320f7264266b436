"""Extract catalog: cleaning, case-insensitive search and download manifests.

The catalog is a small dimension table; requests grow. Every request kind is a
join of the request table with the catalog, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeframe.session import maybe_broadcast

FORMATS = {"pbf": (".osm.pbf", "pbf_url"), "bz2": (".osm.bz2", "bz2_url")}
DEFAULT_FORMAT = "pbf"


def clean_catalog(raw: DataFrame) -> DataFrame:
    """One row per catalog row with a non-empty id; NULL parent -> '', NULL codes -> []."""
    return (raw.where(F.col("region_id").isNotNull() & (F.col("region_id") != ""))
            .select("position", "region_id",
                    F.coalesce("parent", F.lit("")).alias("parent"), "name",
                    F.coalesce("country_codes", F.array().cast("array<string>"))
                    .alias("country_codes"),
                    "pbf_url", "bz2_url"))


def simple_lower(c: Column) -> Column:
    """Lower-case by the Unicode simple (one code point to one) mapping.

    Spark's ``lower`` applies the full mapping, which differs only for the
    dotted capital I and a word-final capital sigma; those are mapped first.
    """
    return F.lower(F.translate(c, "İΣ", "iσ"))


def region_list(requests: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answer list requests: (matches, errors).

    A region matches when its id, parent or name equals the term after
    lower-casing both; whole strings only, direct fields only. Each catalog row
    appears at most once per request. Requests with a NULL or empty term are
    returned as errors instead.
    """
    lists = requests.where(F.col("command") == "list").select("request_id", "term")
    bad = lists.where(F.col("term").isNull() | (F.col("term") == "")).select(
        "request_id", "term", F.lit("empty term").alias("error"))
    good = lists.where(F.col("term").isNotNull() & (F.col("term") != "")).select(
        "request_id", simple_lower(F.col("term")).alias("k"))
    keys = (clean_catalog(catalog)
            .select("position", "region_id", "parent", "name",
                    F.explode(F.array_distinct(F.array(
                        simple_lower(F.col("region_id")), simple_lower(F.col("parent")),
                        simple_lower(F.col("name"))))).alias("k")))
    matches = good.join(maybe_broadcast(keys), "k").select(
        "request_id", "position", "region_id", "parent", "name")
    return matches, bad


def first_by_id(catalog: DataFrame) -> DataFrame:
    """The lowest-position catalog row per exact region id (blank rows excluded)."""
    c = clean_catalog(catalog)
    return (c.groupBy("region_id")
            .agg(F.min_by(F.struct("position", "pbf_url", "bz2_url"), F.col("position"))
                 .alias("r"))
            .select("region_id", "r.position", "r.pbf_url", "r.bz2_url"))


def region_lookup(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every download request, the catalog row whose id equals the zone exactly."""
    downloads = requests.where(F.col("command") == "download").select("request_id", "zone")
    ids = first_by_id(catalog)
    joined = downloads.join(maybe_broadcast(ids), downloads["zone"] == ids["region_id"], "left")
    return joined.select("request_id", "zone", "position", "region_id", "pbf_url", "bz2_url")


def region_download(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Download manifest: file name, source URL and status per download request."""
    downloads = requests.where(F.col("command") == "download").select(
        "request_id", "zone", "format")
    ids = first_by_id(catalog)
    j = downloads.join(maybe_broadcast(ids), downloads["zone"] == ids["region_id"], "left")
    fmt = F.coalesce(F.col("format"), F.lit(DEFAULT_FORMAT))
    valid = fmt.isin(list(FORMATS))
    url = F.when(fmt == "pbf", F.col("pbf_url")).when(fmt == "bz2", F.col("bz2_url"))
    suffix = F.when(fmt == "pbf", F.lit(FORMATS["pbf"][0])).when(fmt == "bz2",
                                                                 F.lit(FORMATS["bz2"][0]))
    status = (F.when(F.col("zone").isNull() | (F.col("zone") == ""), F.lit("empty zone"))
              .when(F.col("region_id").isNull(), F.lit("unknown zone"))
              .when(~valid, F.lit("unknown format"))
              .when(url.isNull() | (url == ""), F.lit("no url"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return j.select("request_id", "zone",
                    F.when(valid, fmt).alias("format_used"),
                    F.when(ok, F.concat(F.col("region_id"), suffix)).alias("file_name"),
                    F.when(ok, url).alias("url"),
                    status.alias("status"))
