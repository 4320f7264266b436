-- Place rows of every node row under style 'fine' of the style table, built
-- with joins and grouping: tags classified as in tag_classify_custom_style,
-- then buckets, class rows, last-wins maps, admin level and point text.
WITH rules AS (
  SELECT DISTINCT rule_no, key_patterns, value_flags FROM style_rules WHERE style_id = 'fine'),
pats AS (SELECT DISTINCT rule_no, unnest(key_patterns) AS pattern FROM rules),
entries AS (
  SELECT rule_no, i, value_flags[i].value AS value, value_flags[i].flags AS flags
  FROM (SELECT *, unnest(range(1, len(value_flags) + 1)) AS i FROM rules)),
last AS (SELECT * FROM entries QUALIFY i = max(i) OVER (PARTITION BY rule_no, value)),
bits AS (
  SELECT rule_no, value,
         CASE WHEN list_contains(string_split(flags, ','), 'skip') THEN 0 ELSE
           COALESCE(list_sum(list_transform(list_distinct(string_split(flags, ',')), lambda t: CASE t
             WHEN 'main' THEN 1 WHEN 'with_name' THEN 2 WHEN 'with_name_key' THEN 4
             WHEN 'fallback' THEN 8 WHEN 'operator' THEN 16 WHEN 'name' THEN 32
             WHEN 'ref' THEN 64 WHEN 'address' THEN 128 WHEN 'house' THEN 256
             WHEN 'postcode' THEN 512 WHEN 'country' THEN 1024 WHEN 'extra' THEN 2048
             WHEN 'interpolation' THEN 4096 ELSE 0 END)), 0) END AS flags
  FROM last),
n AS (
  SELECT row_number() OVER () AS rid, osm_id, tags,
         (COALESCE(lat_offset, 0) + COALESCE(granularity, 100)::BIGINT * lat_raw)::DOUBLE * 1e-9 AS lat,
         (COALESCE(lon_offset, 0) + COALESCE(granularity, 100)::BIGINT * lon_raw)::DOUBLE * 1e-9 AS lon
  FROM osm_nodes),
t AS (
  SELECT rid, osm_id, i - 1 AS pos, tags[i].key AS key, tags[i].value AS value
  FROM (SELECT *, unnest(range(1, len(tags) + 1)) AS i FROM n)),
m AS (
  SELECT t.rid, t.pos, min(p.rule_no) AS rule_no
  FROM t JOIN pats p ON
    (strpos(p.pattern, '*') = 0 AND t.key = p.pattern)
    OR (ends_with(p.pattern, '*') AND starts_with(t.key, left(p.pattern, length(p.pattern) - 1)))
    OR (starts_with(p.pattern, '*') AND ends_with(t.key, substr(p.pattern, 2)))
  GROUP BY t.rid, t.pos),
c AS (
  SELECT t.rid, t.pos, t.key, t.value,
         CASE WHEN m.rule_no IS NULL THEN 0 ELSE COALESCE(v.flags, d.flags, 0) END AS f
  FROM t
  LEFT JOIN m USING (rid, pos)
  LEFT JOIN bits v ON v.rule_no = m.rule_no AND v.value = t.value
  LEFT JOIN bits d ON d.rule_no = m.rule_no AND d.value = ''),
b AS (
  SELECT *, CASE WHEN f & 2 <> 0 THEN 1 WHEN f & 4 <> 0 THEN 2 WHEN f & 1 <> 0 THEN 3
                 WHEN f & 8 <> 0 THEN 4 ELSE 0 END AS bucket
  FROM c),
node AS (
  SELECT rid, bool_or(f & 32 <> 0) AS named, bool_or(bucket IN (1, 2, 3)) AS blocked,
         bool_or(f & 256 <> 0) AS house
  FROM b GROUP BY rid),
first_fallback AS (
  SELECT rid, arg_min(key, pos) AS key, arg_min(value, pos) AS value
  FROM b WHERE bucket = 4 GROUP BY rid),
classes AS (
  SELECT b.rid, b.key AS class, b.value AS type FROM b WHERE b.bucket = 3
  UNION ALL
  SELECT b.rid, b.key, b.value FROM b JOIN node USING (rid) WHERE b.bucket = 1 AND node.named
  UNION ALL
  SELECT node.rid, CASE WHEN node.house THEN 'place' ELSE ff.key END,
         CASE WHEN node.house THEN 'house' ELSE ff.value END
  FROM node LEFT JOIN first_fallback ff USING (rid)
  WHERE NOT node.blocked AND (node.house OR ff.rid IS NOT NULL)),
attrs AS (
  SELECT rid, pos, 0 AS sub, 'name' AS kind, key, value FROM b WHERE f & 32 <> 0
  UNION ALL
  SELECT rid, pos, 0, 'extra', key, value FROM b WHERE f & 2048 <> 0
  UNION ALL
  SELECT rid, pos, 0, 'address', regexp_replace(key, '^(addr:|is_in:)', ''), value
  FROM b WHERE f & 128 <> 0
  UNION ALL
  SELECT rid, pos, 1, 'address', 'postcode', value FROM b WHERE f & 512 <> 0
  UNION ALL
  SELECT rid, pos, 2, 'address', 'country', value FROM b
  WHERE f & 1024 <> 0 AND strlen(value) = 2),
last_attr AS (
  SELECT rid, kind, key, arg_max(value, pos * 4 + sub) AS value
  FROM attrs GROUP BY rid, kind, key),
maps AS (
  SELECT rid,
         map_from_entries(list({'k': key, 'v': value}) FILTER (WHERE kind = 'name')) AS name,
         map_from_entries(list({'k': key, 'v': value}) FILTER (WHERE kind = 'address')) AS address,
         map_from_entries(list({'k': key, 'v': value}) FILTER (WHERE kind = 'extra')) AS extratags
  FROM last_attr GROUP BY rid),
lvl AS (
  SELECT rid, arg_max(TRY_CAST(value AS SMALLINT), pos) AS admin_level
  FROM t WHERE key = 'admin_level' AND regexp_full_match(value, '[+-]?[0-9]+')
    AND TRY_CAST(value AS SMALLINT) IS NOT NULL
  GROUP BY rid)
SELECT n.osm_id, 'N' AS osm_type,
       'SRID=4326;POINT(' || printf('%.6f', n.lat) || ' ' || printf('%.6f', n.lon) || ')' AS geometry,
       classes.class, classes.type,
       COALESCE(lvl.admin_level, 0::SMALLINT) AS admin_level,
       CASE WHEN cardinality(maps.name) > 0 THEN maps.name END AS name,
       CASE WHEN cardinality(maps.address) > 0 THEN maps.address END AS address,
       CASE WHEN cardinality(maps.extratags) > 0 THEN maps.extratags END AS extratags
FROM classes
JOIN n USING (rid)
LEFT JOIN maps USING (rid)
LEFT JOIN lvl USING (rid)
