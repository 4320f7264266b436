"""Bulk-load text lines for the place and place-record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeframe.functions.copy_text import copy_field, copy_line
from placeframe.functions.maps import sorted_map_json


def place_lines(places: DataFrame) -> DataFrame:
    """(osm_id, line) per place row, fields in place column order.

    Strings are quoted; NULL maps and empty strings are empty fields, except
    ``type`` where '' is written as ``""``; maps are key-sorted JSON text.
    """
    def mp(c):
        return copy_field(sorted_map_json(F.col(c)), "text")
    fields = [copy_field(F.col("osm_id"), "number"), copy_field(F.col("osm_type"), "text"),
              copy_field(F.col("geometry"), "text"), copy_field(F.col("class"), "text"),
              copy_field(F.col("type"), "text_keep_empty"),
              copy_field(F.col("admin_level"), "number"),
              mp("name"), mp("address"), mp("extratags")]
    return places.select("osm_id", copy_line(fields).alias("line"))


def record_lines(records: DataFrame) -> DataFrame:
    """(wof_id, line) per place record, columns in record order without ``id``.

    Numbers bare (NULL empty), strings quoted ('' empty), maps as key-sorted
    JSON objects (``{}`` when empty) quoted as strings.
    """
    def mp(c):
        m = F.coalesce(F.col(c), F.create_map().cast("map<string,string>"))
        return copy_field(sorted_map_json(m), "text")
    cols = [c for c in records.columns if c != "id"]
    fields = []
    for c in cols:
        t = dict(records.dtypes)[c]
        if t.startswith("map"):
            fields.append(mp(c))
        elif t in ("bigint", "int", "smallint", "double"):
            fields.append(copy_field(F.col(c), "number"))
        else:
            fields.append(copy_field(F.col(c), "text"))
    return records.select("wof_id", copy_line(fields).alias("line"))
