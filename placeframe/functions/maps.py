"""Map building and JSON rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Arrays up to this length are de-duplicated by pairwise comparison; longer
# ones (place documents can hold hundreds of properties) by sorting.
PAIRWISE_MAX = 32


def last_entries(entries: Column) -> Column:
    """Keep, for each key, only its last entry of an array of (key, value) structs.

    Order of the kept entries is preserved. Spark maps refuse duplicate keys, so
    this runs before ``map_from_entries`` without touching session settings.
    Pairwise comparison: quadratic, the cheapest way for short arrays.
    """
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                               lambda x: x["key"] == e["key"]),
    )


def sorted_by_key(entries: Column) -> Column:
    """Entries as (key, idx, value) sorted by key, then by original position."""
    return F.array_sort(F.transform(entries, lambda e, i: F.struct(
        e["key"].alias("key"), i.alias("idx"), e["value"].alias("value"))))


def last_of_sorted(by_key: Column) -> Column:
    """From :func:`sorted_by_key` output, the last entry of each key in original order.

    The last entry of a key is the end of its run in the sorted array; keeping
    run ends and sorting back by position is O(n log n).
    """
    n = F.size(by_key)
    ends = F.filter(by_key, lambda x, j: (j == n - 1) | F.coalesce(
        F.try_element_at(by_key, j + 2)["key"] != x["key"], F.lit(False)))
    back = F.array_sort(F.transform(ends, lambda x: F.struct(
        x["idx"].alias("idx"), x["key"].alias("key"), x["value"].alias("value"))))
    return F.transform(back, lambda x: F.struct(x["key"].alias("key"),
                                                x["value"].alias("value")))


def last_wins_map(entries: Column, empty_as_null: bool = True) -> Column:
    """A map from (key, value) entries where a later key replaces an earlier one.

    With ``empty_as_null`` an empty result is NULL, otherwise an empty map.
    """
    kept = last_entries(entries)
    m = F.map_from_entries(kept)
    if empty_as_null:
        return F.when(F.size(kept) > 0, m)
    return F.when(F.size(kept) > 0, m).otherwise(
        F.create_map().cast("map<string,string>"))


def add_last_wins_maps(df: DataFrame, entries: dict[str, Column],
                       empty_as_null: bool = True) -> DataFrame:
    """Add one last-wins map column per (name, entry-array expression).

    The entry arrays and their de-duplicated forms are each computed in a
    projection of their own, so every array is built once per row: inlined,
    the de-duplication would rebuild the array for each of its elements.
    """
    tmp = {name: f"_entries_{name}" for name in entries}
    srt = {name: f"_sorted_{name}" for name in entries}
    staged = df.select("*", *[e.alias(tmp[n]) for n, e in entries.items()])
    rest = [c for c in staged.columns if c not in tmp.values()]
    long = staged.select("*", *[
        F.when(F.size(F.col(tmp[n])) > PAIRWISE_MAX, sorted_by_key(F.col(tmp[n]))).alias(srt[n])
        for n in entries])
    kept = long.select(*rest, *[
        F.when(F.size(F.col(tmp[n])) <= PAIRWISE_MAX, last_entries(F.col(tmp[n])))
        .otherwise(last_of_sorted(F.col(srt[n]))).alias(tmp[n]) for n in entries])
    def as_map(c: Column) -> Column:
        m = F.map_from_entries(c)
        if empty_as_null:
            return F.when(F.size(c) > 0, m)
        return F.when(F.size(c) > 0, m).otherwise(F.create_map().cast("map<string,string>"))
    return kept.select(*rest, *[as_map(F.col(tmp[n])).alias(n) for n in entries])


def map_to_json(m: Column) -> Column:
    """JSON object text for a string map; quotes, backslashes and control
    characters are escaped, Unicode is kept, NULL stays NULL."""
    return F.to_json(m)


def sorted_map_json(m: Column) -> Column:
    """JSON object text with keys in sorted order (as bulk-load text wants)."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))
