"""Tag styles: ordered rules that give each (key, value) tag a set of flag bits.

A style is a list of rules in priority order. Each rule has key patterns
(exact, ``prefix*`` or ``*suffix``) and a value -> flags table, where the value
``""`` is the rule's default. The first rule whose pattern matches a key
decides; inside it an exact value entry wins, then the default, then 0.

Styles compile to one built-in ``CASE`` expression, so classification runs in
the JVM inside ``transform`` over the tag array, with no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Flag names and their bits, as style files spell them.
FLAG_BITS = {
    "main": 1,
    "with_name": 2,
    "with_name_key": 4,
    "fallback": 8,
    "operator": 16,
    "name": 32,
    "ref": 64,
    "address": 128,
    "house": 256,
    "postcode": 512,
    "country": 1024,
    "extra": 2048,
    "interpolation": 4096,
}
SKIP_TOKEN = "skip"

MAIN = FLAG_BITS["main"]
WITH_NAME = FLAG_BITS["with_name"]
WITH_NAME_KEY = FLAG_BITS["with_name_key"]
FALLBACK = FLAG_BITS["fallback"]
NAME = FLAG_BITS["name"]
REF = FLAG_BITS["ref"]
ADDRESS = FLAG_BITS["address"]
HOUSE = FLAG_BITS["house"]
POSTCODE = FLAG_BITS["postcode"]
COUNTRY = FLAG_BITS["country"]
EXTRA = FLAG_BITS["extra"]

# The default style: 29 rules in priority order, as (key patterns, value -> flags).
# The spellings "cemetry" and "bicyle" are the style's own.
DEFAULT_STYLE_SPEC = [
    (["*source"], {"": "skip"}),
    (["name:prefix", "name:suffix", "name:prefix:*", "name:suffix:*", "name:etymology",
      "name:signed", "name:botanical", "wikidata", "*:wikidata"], {"": "extra"}),
    (["ref", "int_ref", "nat_ref", "reg_ref", "loc_ref", "old_ref", "iata", "icao", "pcode",
      "pcode:*"], {"": "ref"}),
    (["name", "name:*", "int_name", "int_name:*", "nat_name", "nat_name:*", "reg_name",
      "reg_name:*", "loc_name", "loc_name:*", "old_name", "old_name:*", "alt_name",
      "alt_name:*", "alt_name_*", "official_name", "official_name:*", "place_name",
      "place_name:*", "short_name", "short_name:*", "brand"], {"": "name"}),
    (["addr:housename"], {"": "name,house"}),
    (["emergency"], {"fire_hydrant": "skip", "yes": "skip", "no": "skip", "": "main"}),
    (["historic", "military"], {"no": "skip", "yes": "skip", "": "main"}),
    (["natural"], {"yes": "skip", "no": "skip", "coastline": "skip", "": "main,with_name"}),
    (["landuse"], {"cemetry": "main,with_name", "": "main,fallback,with_name"}),
    (["highway"], {"no": "skip", "turning_circle": "skip", "mini_roundabout": "skip",
                   "noexit": "skip", "crossing": "skip", "give_way": "skip", "stop": "skip",
                   "street_lamp": "main,with_name", "traffic_signals": "main,with_name",
                   "service": "main,with_name", "cycleway": "main,with_name",
                   "path": "main,with_name", "footway": "main,with_name",
                   "steps": "main,with_name", "bridleway": "main,with_name",
                   "track": "main,with_name", "byway": "main,with_name",
                   "motorway_link": "main,with_name", "trunk_link": "main,with_name",
                   "primary_link": "main,with_name", "secondary_link": "main,with_name",
                   "tertiary_link": "main,with_name", "": "main"}),
    (["railway"], {"level_crossing": "skip", "no": "skip", "rail": "skip",
                   "": "main,with_name"}),
    (["man_made"], {"survey_point": "skip", "cutline": "skip", "": "main"}),
    (["aerialway"], {"pylon": "skip", "no": "skip", "": "main"}),
    (["boundary"], {"place": "skip", "postal_code": "main", "": "main,with_name"}),
    (["amenity"], {"restaurant": "main,operator", "fuel": "main,operator"}),
    (["aeroway", "amenity", "club", "craft", "leisure", "office", "mountain_pass"],
     {"no": "skip", "": "main"}),
    (["shop"], {"no": "skip", "": "main,operator"}),
    (["tourism"], {"yes": "skip", "no": "skip", "": "main,operator"}),
    (["bridge", "tunnel"], {"": "main,with_name_key"}),
    (["waterway"], {"riverbank": "skip", "": "main,with_name"}),
    (["place"], {"": "main"}),
    (["junction"], {"": "main,fallback,with_name"}),
    (["postal_code", "postcode", "addr:postcode", "tiger:zip_left", "tiger:zip_right"],
     {"": "postcode,fallback"}),
    (["country_code", "ISO3166-1", "is_in:country_code", "is_in:country", "addr:country",
      "addr:country_code"], {"": "country"}),
    (["addr:housenumber", "addr:conscriptionnumber", "addr:streetnumber"],
     {"": "address,house"}),
    (["addr:interpolation"], {"": "interpolation,address"}),
    (["addr:*", "is_in:*", "tiger:county"], {"": "address"}),
    (["building"], {"no": "skip", "": "main,fallback,with_name"}),
    (["tracktype", "traffic_calming", "service", "cuisine", "capital", "dispensing",
      "religion", "denomination", "sport", "internet_access", "lanes", "surface",
      "smoothness", "width", "est_width", "incline", "opening_hours", "collection_times",
      "service_times", "disused", "wheelchair", "sac_scale", "trail_visibility", "mtb:scale",
      "mtb:description", "wood", "drive_through", "drive_in", "access", "vehicle", "bicyle",
      "foot", "goods", "hgv", "motor_vehicle", "motor_car", "oneway", "date_on", "date_off",
      "day_on", "day_off", "hour_on", "hour_off", "maxweight", "maxheight", "maxspeed", "fee",
      "toll", "charge", "population", "description", "image", "attribution", "fax", "email",
      "url", "website", "phone", "real_ale", "smoking", "food", "camera", "brewery",
      "locality", "wikipedia", "wikipedia:*", "access:*", "contact:*", "drink:*", "toll:*",
      "area"], {"": "extra"}),
]


def parse_flags(text: str) -> int:
    """Flag bits of a comma-separated flag list (tokens are not trimmed).

    Unknown and repeated tokens add nothing; ``skip`` anywhere makes the result 0.
    """
    tokens = set(text.split(","))
    if SKIP_TOKEN in tokens:
        return 0
    return sum(FLAG_BITS.get(t, 0) for t in tokens)


def flags_column(text: Column) -> Column:
    """Spark twin of :func:`parse_flags` for a column of flag lists."""
    tokens = F.split(text, ",", -1)
    total = F.aggregate(
        F.array_distinct(tokens), F.lit(0),
        lambda acc, t: acc + F.coalesce(
            F.create_map(*[x for k, v in FLAG_BITS.items() for x in (F.lit(k), F.lit(v))])[t],
            F.lit(0)))
    return F.coalesce(
        F.when(F.array_contains(tokens, SKIP_TOKEN), F.lit(0)).otherwise(total), F.lit(0))


def pattern_kind(p: str | None) -> str:
    """'exact', 'prefix', 'suffix' or 'invalid' for one key pattern."""
    if p is None or p == "":
        return "invalid"
    n = p.count("*")
    if n == 0:
        return "exact"
    if n == 1 and p.endswith("*") and len(p) > 1:
        return "prefix"
    if n == 1 and p.startswith("*") and len(p) > 1:
        return "suffix"
    return "invalid"


def pattern_kind_column(p: Column) -> Column:
    """Spark twin of :func:`pattern_kind`."""
    stars = F.length(p) - F.length(F.replace(p, F.lit("*"), F.lit("")))
    return (F.when(p.isNull() | (p == ""), "invalid")
            .when(stars == 0, "exact")
            .when((stars == 1) & p.endswith("*") & (F.length(p) > 1), "prefix")
            .when((stars == 1) & p.startswith("*") & (F.length(p) > 1), "suffix")
            .otherwise("invalid"))


@dataclass
class Rule:
    """One style rule: key patterns and value -> flag bits ('' is the default)."""

    patterns: list[str]
    values: dict[str, int] = field(default_factory=dict)


@dataclass
class Style:
    """Rules in priority order."""

    rules: list[Rule]

    def validate(self) -> None:
        bad = [p for r in self.rules for p in r.patterns if pattern_kind(p) == "invalid"]
        if bad:
            raise ValueError(f"style holds invalid key patterns: {bad!r}")


def default_style() -> Style:
    return Style([Rule(list(keys), {v: parse_flags(f) for v, f in values.items()})
                  for keys, values in DEFAULT_STYLE_SPEC])


def key_matches(key: Column, patterns: list[str]) -> Column:
    """Case-sensitive match of a key against exact, prefix and suffix patterns.

    ``*`` may match nothing; an empty key never matches a valid pattern.
    """
    exact = sorted({p for p in patterns if pattern_kind(p) == "exact"})
    prefixes = sorted({p[:-1] for p in patterns if pattern_kind(p) == "prefix"})
    suffixes = sorted({p[1:] for p in patterns if pattern_kind(p) == "suffix"})
    conds = []
    if exact:
        conds.append(key.isin(exact))
    conds += [key.startswith(p) for p in prefixes]
    conds += [key.endswith(s) for s in suffixes]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _value_flags(value: Column, values: dict[str, int]) -> Column:
    """Flags of a value; values with equal flags are looked up together in one set."""
    default = values.get("", 0)
    by_flags: dict[int, list[str]] = {}
    for v, f in values.items():
        if v != "" and f != default:
            by_flags.setdefault(f, []).append(v)
    expr = F
    for f, same in by_flags.items():
        expr = expr.when(value.isin(same), F.lit(f))
    return expr.otherwise(F.lit(default)) if by_flags else F.lit(default)


def classify_column(key: Column, value: Column, style: Style) -> Column:
    """Flag bits of one tag: the first rule whose pattern matches decides."""
    style.validate()
    expr = None
    for rule in style.rules:
        cond = key_matches(key, rule.patterns)
        flags = _value_flags(value, rule.values)
        expr = F.when(cond, flags) if expr is None else expr.when(cond, flags)
    if expr is None:
        return F.lit(0)
    return expr.otherwise(F.lit(0))


def style_entries(style_rules: DataFrame) -> DataFrame:
    """One row per (style, rule, distinct pattern, value) with parsed flag bits.

    Copies of a (style_id, rule_no) row collapse to one; within a rule a value
    listed twice keeps its last entry; a repeated pattern gives one row per value.
    """
    rules = style_rules.dropDuplicates(["style_id", "rule_no"])
    vf = F.col("value_flags")
    kept = F.filter(
        vf, lambda e, i: ~F.exists(F.slice(vf, i + 2, F.size(vf)),
                                   lambda x: x["value"] == e["value"]))
    return (rules
            .select("style_id", "rule_no",
                    F.explode(F.array_distinct("key_patterns")).alias("pattern"),
                    kept.alias("entries"))
            .select("style_id", "rule_no", "pattern", F.inline("entries"))
            .select("style_id", "rule_no", "pattern", "value",
                    flags_column(F.col("flags")).alias("flags")))


def pattern_check(style_rules: DataFrame) -> DataFrame:
    """Every distinct (style, rule, pattern) with its kind and whether the style is valid."""
    pats = (style_rules
            .select("style_id", "rule_no", F.explode("key_patterns").alias("pattern"))
            .distinct()
            .withColumn("kind", pattern_kind_column(F.col("pattern"))))
    valid = F.bool_and(F.col("kind") != "invalid").over(Window.partitionBy("style_id"))
    return pats.select("style_id", "rule_no", "pattern", "kind", valid.alias("style_valid"))


def load_style(style_rules: DataFrame, style_id: str) -> Style:
    """Collect one named style from a style table into a :class:`Style`.

    A style is configuration that becomes part of the query plan. A style with an invalid pattern, or a missing style, is refused.
    """
    one = style_rules.where(F.col("style_id") == style_id)
    kinds = (one.select(F.explode("key_patterns").alias("pattern"))
             .where(pattern_kind_column(F.col("pattern")) == "invalid")
             .limit(5).collect())
    if kinds:
        raise ValueError(f"style {style_id!r} holds invalid key patterns: "
                         f"{[r.pattern for r in kinds]!r}")
    entries = style_entries(one)
    rows = entries.collect()
    rule_rows = one.dropDuplicates(["rule_no"]).select("rule_no", "key_patterns").collect()
    if not rule_rows:
        raise ValueError(f"no style named {style_id!r}")
    by_rule: dict[int, Rule] = {}
    for r in sorted(rule_rows, key=lambda r: r.rule_no):
        by_rule[r.rule_no] = Rule(list(dict.fromkeys(r.key_patterns)), {})
    for e in rows:
        by_rule[e.rule_no].values[e.value] = e.flags
    return Style([by_rule[k] for k in sorted(by_rule)])
