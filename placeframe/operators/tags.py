"""Tag-level operators: pattern filters and per-tag classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeframe.operators.styles import Style, classify_column, key_matches, pattern_kind


def filter_tags(tags: Column, patterns: list[str]) -> Column:
    """Keep, in order and with repeats, the tags whose key matches any pattern."""
    bad = [p for p in patterns if pattern_kind(p) == "invalid"]
    if bad:
        raise ValueError(f"invalid key patterns: {bad!r}")
    return F.filter(tags, lambda t: F.coalesce(key_matches(t["key"], patterns), F.lit(False)))


def tag_pattern_filter(nodes: DataFrame, patterns: list[str]) -> DataFrame:
    """One row per node row with only the tags whose key matches ``patterns``."""
    return nodes.select("osm_id", filter_tags(F.col("tags"), patterns).alias("tags"))


def classified_tags(tags: Column, style: Style) -> Column:
    """The tag array with each tag's 0-based position and flag bits attached."""
    return F.transform(
        tags,
        lambda t, i: F.struct(i.alias("pos"), t["key"].alias("key"), t["value"].alias("value"),
                              classify_column(t["key"], t["value"], style).alias("flags")))


def tag_classify(nodes: DataFrame, style: Style) -> DataFrame:
    """One row per (node row, tag) with the tag's flag bits under ``style``.

    The tags are exploded first, so the style expression runs on plain columns
    inside whole-stage code generation rather than inside an array lambda.
    """
    return (nodes
            .select("osm_id", F.posexplode("tags").alias("pos", "t"))
            .select("osm_id", "pos", F.col("t.key").alias("key"), F.col("t.value").alias("value"))
            .select("osm_id", "pos", "key", "value",
                    classify_column(F.col("key"), F.col("value"), style).alias("flags")))
