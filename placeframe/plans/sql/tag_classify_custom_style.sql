-- Flag bits of every node tag under style 'fine' of the style table: the
-- lowest-numbered rule with a pattern matching the key decides; in it the
-- tag's value entry, else the default ('') entry, else 0.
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
n AS (SELECT row_number() OVER () AS rid, osm_id, tags FROM osm_nodes),
t AS (
  SELECT rid, osm_id, i - 1 AS pos, tags[i].key AS key, tags[i].value AS value
  FROM (SELECT *, unnest(range(1, len(tags) + 1)) AS i FROM n)),
m AS (
  SELECT t.rid, t.pos, min(p.rule_no) AS rule_no
  FROM t JOIN pats p ON
    (strpos(p.pattern, '*') = 0 AND t.key = p.pattern)
    OR (ends_with(p.pattern, '*') AND starts_with(t.key, left(p.pattern, length(p.pattern) - 1)))
    OR (starts_with(p.pattern, '*') AND ends_with(t.key, substr(p.pattern, 2)))
  GROUP BY t.rid, t.pos)
SELECT t.osm_id, t.pos::INT AS pos, t.key, t.value,
       (CASE WHEN m.rule_no IS NULL THEN 0 ELSE COALESCE(v.flags, d.flags, 0) END)::INT AS flags
FROM t
LEFT JOIN m USING (rid, pos)
LEFT JOIN bits v ON v.rule_no = m.rule_no AND v.value = t.value
LEFT JOIN bits d ON d.rule_no = m.rule_no AND d.value = ''
