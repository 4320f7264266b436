"""Place documents (GeoJSON features) -> place records.

Documents are parsed by ``from_json`` into ``id variant`` and
``properties map<string,variant>``: the JSON parser walks the document in
order, so the map keeps property order, repeated keys and JSON types. Each
property gets a role from its key (matched case-sensitively from the end):

- latitude: at least 9 characters, ending in ``atitude``
- longitude: at least 10 characters, ending in ``ongitude``
- country: at least 8 characters, ending in ``country`` (bare ``country`` is other)
- preferred_name / variant_name: ``...:<lang>_x_preferred`` / ``..._x_variant``
- other: everything else

Winners are positional: the first non-zero number per coordinate, the first
non-empty string for the country, and per language the last non-empty name
list. Everything runs as JVM expressions over the property array; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeframe.functions.coordinates import point_ewkt
from placeframe.functions.maps import add_last_wins_maps

DOC_SCHEMA = "array<struct<id:variant,properties:map<string,variant>>>"
# Stands after each document in an array; it is only read if the text before it is one whole value.
END_MARK = "end of document"
# Strict JSON: no single quotes, NaN, leading zeros or comments.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}
DOCUMENT_SUFFIX = "geojson"
HIERARCHY_KEY = "wof:hierarchy"
HIERARCHY_LEVELS = ["continent_id", "country_id", "county_id", "locality_id", "region_id",
                    "macroregion_id"]
STORED_LEVELS = ["continent_id", "country_id", "county_id", "locality_id", "region_id"]
PREFERRED_RE = r":([^:]*)_x_preferred\z"
VARIANT_RE = r":([^:]*)_x_variant\z"
NUMBER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]

RECORD_COLUMNS = ["id", "wof_id", "continent_id", "country_id", "country_code", "county_id",
                  "locality_id", "region_id", "preferred_names", "variant_names"]


def is_document_member(kind: Column, member: Column, content: Column) -> Column:
    """A regular member named ``*geojson`` (case-sensitive) with non-empty content."""
    return ((kind == "file") & member.endswith(DOCUMENT_SUFFIX)
            & content.isNotNull() & (content != ""))


def member_status(kind: Column, member: Column, content: Column, corrupt: Column) -> Column:
    """Why a member does not load: 'not a file', 'name', 'empty', 'malformed'; NULL if it loads."""
    return (F.when(kind != "file", F.lit("not a file"))
            .when(~member.endswith(DOCUMENT_SUFFIX), F.lit("name"))
            .when(content.isNull() | (content == ""), F.lit("empty"))
            .when(corrupt, F.lit("malformed")))


def parse_documents(members: DataFrame, content: str = "content") -> DataFrame:
    """Add ``_doc`` (parsed struct) and ``corrupt`` (not one valid JSON object)."""
    text = F.concat(F.lit("["), F.col(content).cast("string"), F.lit(f',{{"id":"{END_MARK}"}}]'))
    parsed = F.from_json(text, DOC_SCHEMA, JSON_OPTIONS)
    end = F.try_variant_get(F.col("_parsed")[1]["id"], "$", "string")
    whole = (F.size("_parsed") == 2) & F.col("_parsed")[0].isNotNull() & (end == END_MARK)
    return (members.withColumn("_parsed", parsed)
            .withColumn("_doc", F.col("_parsed")[0])
            .withColumn("corrupt", ~F.coalesce(whole, F.lit(False)))
            .drop("_parsed"))


def load_documents(members: DataFrame) -> DataFrame:
    """Parsed document members with ``_status``: 'malformed', or NULL if the document loads.

    Folders, links, other names and empty members are no documents and are left out.
    """
    documents = members.where(is_document_member(F.col("member_kind"), F.col("member"), F.col("content")))
    return parse_documents(documents).withColumn("_status", F.when(F.col("corrupt"), F.lit("malformed")))


def document_rows(members: DataFrame) -> DataFrame:
    """Members a load uses: regular ``*geojson`` files with valid JSON, repeats kept."""
    sel = members.where(is_document_member(F.col("member_kind"), F.col("member"),
                                           F.col("content")))
    return parse_documents(sel).where(~F.col("corrupt"))


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = vtype(v)
    return t.isin(NUMBER_TYPES) | t.startswith("DECIMAL")


def integer_or_zero(v: Column) -> Column:
    """The value if it is a JSON integer (fits 64 bits), else 0; NULL stays NULL."""
    return F.when(v.isNull(), F.lit(None).cast("bigint")).when(
        vtype(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
        F.try_variant_get(v, "$", "bigint")).otherwise(F.lit(0).cast("bigint"))


def role_of(key: Column) -> Column:
    n = F.char_length(key)
    # The cheap suffix test guards each regular expression.
    return (F.when((n >= 9) & key.endswith("atitude"), F.lit("latitude"))
            .when((n >= 10) & key.endswith("ongitude"), F.lit("longitude"))
            .when((n >= 8) & key.endswith("country"), F.lit("country"))
            .when(key.endswith("_x_preferred") & key.rlike(PREFERRED_RE),
                  F.lit("preferred_name"))
            .when(key.endswith("_x_variant") & key.rlike(VARIANT_RE), F.lit("variant_name"))
            .otherwise(F.lit("other")))


def lang_of(key: Column, role: Column) -> Column:
    return (F.when(role == "preferred_name", F.regexp_extract(key, PREFERRED_RE, 1))
            .when(role == "variant_name", F.regexp_extract(key, VARIANT_RE, 1)))


def properties_array(props: Column) -> Column:
    """Properties in document order with position, role, language and typed values.

    Two passes over the entries: the first finds each value's JSON type and each
    key's role once, the second derives the typed values from them, so nothing
    is evaluated twice per property inside the lambdas.
    """
    typed = F.transform(F.map_entries(props), lambda e, i: F.struct(
        i.alias("pos"), e["key"].alias("key"), e["value"].alias("v"),
        vtype(e["value"]).alias("t"), role_of(e["key"]).alias("role")))

    def one(x):
        v, t, role = x["v"], x["t"], x["role"]
        num = F.when(t.isin(NUMBER_TYPES) | t.startswith("DECIMAL"),
                     F.try_variant_get(v, "$", "double"))
        s = F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        is_name = role.isin("preferred_name", "variant_name")
        arr = F.when(is_name & t.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
        first = F.try_element_at(arr, F.lit(1))
        first_name = F.when(vtype(first) == "STRING",
                            F.try_variant_get(first, "$", "string")).otherwise(F.lit(""))
        return F.struct(x["pos"].alias("pos"), x["key"].alias("key"), role.alias("role"),
                        lang_of(x["key"], role).alias("lang"), num.alias("num"),
                        s.alias("str"), F.when(F.size(arr) > 0, first_name).alias("name"))
    return F.transform(typed, one)


def _winner(props: Column, role: str, ok) -> Column:
    return F.try_element_at(F.filter(props, lambda x: (x["role"] == role) & ok(x)), F.lit(1))


def _lat_win(p):
    return _winner(p, "latitude", lambda x: F.coalesce(x["num"] != 0, F.lit(False)))


def _lon_win(p):
    return _winner(p, "longitude", lambda x: F.coalesce(x["num"] != 0, F.lit(False)))


def _country_win(p):
    return _winner(p, "country", lambda x: F.coalesce(x["str"] != "", F.lit(False)))


def name_entries(props: Column, role: str) -> Column:
    """(lang, name) entries of the non-empty name lists of one role, in document order."""
    return F.transform(F.filter(props, lambda x: (x["role"] == role) & x["name"].isNotNull()),
                       lambda x: F.struct(x["lang"].alias("key"), x["name"].alias("value")))


def metadata_entries(props: Column, lat_pos: Column, lon_pos: Column,
                     cc_pos: Column) -> Column:
    """(key, string) entries of properties not used elsewhere: role 'other', or a
    coordinate or country key after that role's winner (given by its position)."""
    def after(x, pos):
        return F.coalesce(pos.isNotNull() & (x["pos"] > pos), F.lit(False))

    keep = F.filter(props, lambda x: x["str"].isNotNull() & (
        (x["role"] == "other")
        | ((x["role"] == "latitude") & after(x, lat_pos))
        | ((x["role"] == "longitude") & after(x, lon_pos))
        | ((x["role"] == "country") & after(x, cc_pos))))
    return F.transform(keep, lambda x: F.struct(x["key"].alias("key"), x["str"].alias("value")))


def with_winners(d: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, wof_id, the annotated properties and the winning coordinate and
    country elements (``_lat``, ``_lon``, ``_cc``), each found once per document."""
    p = F.col("_props")
    return d.select(*keep, "wof_id", "_props", "_doc", _lat_win(p).alias("_lat"),
                    _lon_win(p).alias("_lon"), _country_win(p).alias("_cc"))


def _map_frame(d: DataFrame, keep: list[str], maps: list[str]) -> DataFrame:
    """``keep`` plus the requested maps (preferred_names, variant_names, metadata);
    each map is empty, never NULL, when nothing qualifies."""
    p = F.col("_props")
    entries = {
        "preferred_names": name_entries(p, "preferred_name"),
        "variant_names": name_entries(p, "variant_name"),
        "metadata": metadata_entries(p, F.col("_lat.pos"), F.col("_lon.pos"),
                                     F.col("_cc.pos")),
    }
    w = with_winners(d, keep)
    return add_last_wins_maps(w, {m: entries[m] for m in maps}, empty_as_null=False)


def hierarchy_columns(props_map: Column) -> list[Column]:
    """The six ancestor ids from the first element of the first ``wof:hierarchy``."""
    h = F.try_element_at(F.filter(F.map_entries(props_map),
                                  lambda e: e["key"] == HIERARCHY_KEY), F.lit(1))["value"]
    arr = F.try_variant_get(h, "$", "array<variant>")
    first = F.try_element_at(arr, F.lit(1))
    present = F.coalesce(F.size(arr) > 0, F.lit(False))
    cols = []
    for level in HIERARCHY_LEVELS:
        v = F.try_variant_get(first, f"$.{level}", "variant")
        val = F.when(vtype(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                     F.try_variant_get(v, "$", "bigint")).otherwise(F.lit(0).cast("bigint"))
        cols.append(F.when(present, val).alias(level))
    return cols


def with_properties(docs: DataFrame) -> DataFrame:
    """Add ``wof_id`` and the annotated property array ``_props``."""
    return (docs
            .withColumn("wof_id", F.coalesce(integer_or_zero(F.col("_doc.id")),
                                             F.lit(0).cast("bigint")))
            .withColumn("_props", F.coalesce(properties_array(F.col("_doc.properties")),
                                             F.array().cast(
                                                 "array<struct<pos:int,key:string,role:string,"
                                                 "lang:string,num:double,str:string,"
                                                 "name:string>>"))))


def property_roles(docs: DataFrame) -> DataFrame:
    """One row per (document, property) with position, key, role and language."""
    d = with_properties(docs)
    return (d.select("wof_id", F.inline_outer("_props"))
            .where(F.col("pos").isNotNull())
            .select("wof_id", "pos", "key", "role", "lang"))


def record_frame(d: DataFrame, keep: list[str] | None = None, layout_latlong: bool = False,
                 metadata: bool = False, axis_order: str = "lat_lon") -> DataFrame:
    """``keep`` plus the record columns (without ``id``) over a frame from
    :func:`with_properties`."""
    keep = list(keep or [])
    maps = ["preferred_names", "variant_names"] + (["metadata"] if metadata else [])
    m = _map_frame(d, keep, maps)
    levels = dict(zip(HIERARCHY_LEVELS, hierarchy_columns(F.col("_doc.properties"))))
    lat, lon = F.col("_lat.num"), F.col("_lon.num")
    cols = [F.col("wof_id"), levels["continent_id"], levels["country_id"],
            F.coalesce(F.col("_cc.str"), F.lit("")).alias("country_code"),
            levels["county_id"], levels["locality_id"], levels["region_id"], *maps]
    if layout_latlong:
        cols += [lat.alias("latitude"), lon.alias("longitude")]
    else:
        cols.append(point_ewkt(lat, lon, axis_order).alias("geometry"))
    return m.select(*keep, *cols)


def wof_records(docs: DataFrame, layout_latlong: bool = False, metadata: bool = False,
                keep: list[str] | None = None) -> DataFrame:
    """Parsed, valid documents -> records without ``id`` (ids are assigned at write time)."""
    return record_frame(with_properties(docs), keep, layout_latlong, metadata)


def hierarchy(docs: DataFrame) -> DataFrame:
    """wof_id and all six hierarchy levels (macroregion included)."""
    d = with_properties(docs)
    return d.select("wof_id", *hierarchy_columns(F.col("_doc.properties")))


def coordinates(docs: DataFrame) -> DataFrame:
    d = with_properties(docs)
    p = F.col("_props")
    return d.select("wof_id", _lat_win(p)["num"].alias("latitude"),
                    _lon_win(p)["num"].alias("longitude"))


def country_code(docs: DataFrame) -> DataFrame:
    d = with_properties(docs)
    return d.select("wof_id", F.coalesce(_country_win(F.col("_props"))["str"],
                                         F.lit("")).alias("country_code"))


def preferred_names(docs: DataFrame) -> DataFrame:
    return _map_frame(with_properties(docs), [], ["preferred_names"]).select(
        "wof_id", "preferred_names")


def variant_names(docs: DataFrame) -> DataFrame:
    return _map_frame(with_properties(docs), [], ["variant_names"]).select(
        "wof_id", "variant_names")


def metadata(docs: DataFrame) -> DataFrame:
    return _map_frame(with_properties(docs), [], ["metadata"]).select("wof_id", "metadata")


def geojson_features(members: DataFrame) -> DataFrame:
    """Per document member: feature id, property keys in order, corrupt flag."""
    sel = members.where(is_document_member(F.col("member_kind"), F.col("member"),
                                           F.col("content")))
    d = parse_documents(sel)
    ok = ~F.col("corrupt")
    return d.select(
        "archive", "member",
        F.when(ok, F.coalesce(integer_or_zero(F.col("_doc.id")),
                              F.lit(0).cast("bigint"))).alias("wof_id"),
        F.when(ok, F.coalesce(F.map_keys(F.col("_doc.properties")),
                              F.array().cast("array<string>"))).alias("property_keys"),
        F.col("corrupt"))


def quarantine(members: DataFrame) -> DataFrame:
    """Members a load cannot use, with the reason."""
    d = parse_documents(members)
    reason = member_status(F.col("member_kind"), F.col("member"), F.col("content"),
                           F.col("corrupt"))
    return (d.select("archive", "member", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_features(records: DataFrame) -> DataFrame:
    """wof_ids held by more than one record, with count and sorted archives.

    Records are first counted per id and archive, so the records of a hot id
    spread over tasks and only its distinct archives are gathered in a list.
    """
    per_archive = records.groupBy("wof_id", "archive").agg(F.count(F.lit(1)).alias("n"))
    return (per_archive.groupBy("wof_id")
            .agg(F.sum("n").alias("n"),
                 F.sort_array(F.collect_list("archive")).alias("archives"))
            .where(F.col("n") > 1))
