"""Every place piece equals a plain-Python statement of the rules on random tag lists."""

import random
import re

import pytest

from placeframe.operators.places import osm_places, place_part
from placeframe.operators.styles import DEFAULT_STYLE_SPEC, default_style, pattern_kind

NODES = "osm_id bigint, lat double, lon double, tags array<struct<key:string,value:string>>"
MAIN, WITH_NAME, WITH_NAME_KEY, FALLBACK = 1, 2, 4, 8
NAME, REF, ADDRESS, HOUSE, POSTCODE, COUNTRY, EXTRA = 32, 64, 128, 256, 512, 1024, 2048


def matches(pattern, key):
    kind = pattern_kind(pattern)
    if kind == "exact":
        return key == pattern
    if kind == "prefix":
        return key.startswith(pattern[:-1])
    if kind == "suffix":
        return key.endswith(pattern[1:])
    return False


def flags_of(style, key, value):
    for rule in style.rules:
        if any(matches(p, key) for p in rule.patterns):
            return rule.values.get(value, rule.values.get("", 0))
    return 0


def bucket(f):
    for b, bit in ((1, WITH_NAME), (2, WITH_NAME_KEY), (3, MAIN), (4, FALLBACK)):
        if f & bit:
            return b
    return 0


def last_wins(pairs):
    out = {}
    for k, v in pairs:
        out[k] = v
    return out or None


def brute(style, tags):
    fl = [flags_of(style, k, v) for k, v in tags]
    named = any(f & NAME for f in fl)
    addr = []
    for (k, v), f in zip(tags, fl):
        if f & ADDRESS:
            for p in ("addr:", "is_in:"):
                if k.startswith(p):
                    k = k[len(p):]
                    break
            addr.append((k, v))
        if f & POSTCODE:
            addr.append(("postcode", v))
        if f & COUNTRY and len(v.encode("utf-8")) == 2:
            addr.append(("country", v))
    levels = [v for k, v in tags if k == "admin_level" and re.fullmatch(r"[+-]?[0-9]+", v)
              and -32768 <= int(v) <= 32767]
    buckets = [bucket(f) for f in fl]
    main = [(i, k, v) for i, ((k, v), b) in enumerate(zip(tags, buckets)) if b == 3]
    with_name = [(i, k, v) for i, ((k, v), b) in enumerate(zip(tags, buckets)) if b == 1]
    suppressed = ([(i, k, v, "with_name_key") for i, ((k, v), b) in enumerate(zip(tags, buckets))
                   if b == 2]
                  + ([(i, k, v, "unnamed") for i, k, v in with_name] if not named else []))
    fallback = []
    if not any(b in (1, 2, 3) for b in buckets):
        if any(f & HOUSE for f in fl):
            fallback = [("place", "house")]
        else:
            firsts = [(k, v) for (k, v), b in zip(tags, buckets) if b == 4]
            fallback = firsts[:1]
    return {
        "names": last_wins((k, v) for (k, v), f in zip(tags, fl) if f & NAME),
        "refs": last_wins((k, v) for (k, v), f in zip(tags, fl) if f & REF),
        "extratags": last_wins((k, v) for (k, v), f in zip(tags, fl) if f & EXTRA),
        "address": last_wins(addr),
        "admin_level": int(levels[-1]) if levels else 0,
        "main_classes": sorted(main),
        "named_classes": sorted(with_name) if named else [],
        "suppressed_classes": sorted(suppressed),
        "fallback": fallback,
        "classes": sorted([(k, v) for _i, k, v in main]
                          + ([(k, v) for _i, k, v in with_name] if named else []) + fallback),
    }


def vocabulary():
    keys, values = set(), {"yes", "no", "", "X", "Gannet Row", "fr", "FR", "France", "ÆØ", " D"}
    for patterns, vals in DEFAULT_STYLE_SPEC:
        for p in patterns:
            if pattern_kind(p) == "exact":
                keys.add(p)
            elif pattern_kind(p) == "prefix":
                keys.update({p[:-1], p[:-1] + "en"})
            else:
                keys.update({p[1:], "ref:" + p[1:]})
        values.update(vals)
    keys.update({"foo", "NAME", "Highway", "", "name:", "admin_level", "addr:city", "is_in:city"})
    return sorted(keys), sorted(values) + ["+4", "4.0", " 6", "99999", "-3", "12"]


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(20240)
    keys, values = vocabulary()
    out = []
    for i in range(400):
        n = rng.choice([0, 1, 2, 3, 5, 8])
        out.append((i, [(rng.choice(keys), rng.choice(values)) for _ in range(n)]))
    return out


@pytest.fixture(scope="module")
def nodes(spark, cases):
    rows = [(i, 1.5, 2.5, [{"key": k, "value": v} for k, v in tags]) for i, tags in cases]
    return spark.createDataFrame(rows, NODES)


MAP_PARTS = {"names": "name", "refs": "refs", "extratags": "extratags", "address": "address"}


@pytest.mark.parametrize("part", sorted(MAP_PARTS) + ["admin_level"])
def test_per_node_parts(nodes, cases, part):
    style = default_style()
    col = MAP_PARTS.get(part, part)
    got = {r.osm_id: r[col] for r in place_part(nodes, part).collect()}
    for i, tags in cases:
        assert got[i] == brute(style, tags)[part], (i, tags)


@pytest.mark.parametrize("part", ["main_classes", "named_classes", "suppressed_classes",
                                  "fallback"])
def test_class_parts(nodes, cases, part):
    style = default_style()
    got = {}
    for r in place_part(nodes, part).collect():
        got.setdefault(r.osm_id, []).append(tuple(r)[1:])
    for i, tags in cases:
        assert sorted(got.get(i, [])) == sorted(brute(style, tags)[part]), (i, tags)


def test_place_rows(nodes, cases):
    style = default_style()
    got = {}
    for r in osm_places(nodes).collect():
        got.setdefault(r.osm_id, []).append((r["class"], r["type"]))
    for i, tags in cases:
        assert sorted(got.get(i, [])) == brute(style, tags)["classes"], (i, tags)
