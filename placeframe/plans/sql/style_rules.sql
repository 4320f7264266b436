-- One row per style, rule, distinct pattern and value (last entry of a repeated
-- value wins) with the combined flag bits of its comma-separated flag list.
WITH r AS (SELECT DISTINCT style_id, rule_no, key_patterns, value_flags FROM style_rules),
e AS (
  SELECT style_id, rule_no, key_patterns, i, value_flags[i].value AS value,
         value_flags[i].flags AS flags
  FROM (SELECT *, unnest(range(1, len(value_flags) + 1)) AS i FROM r)),
last AS (
  SELECT * FROM e
  QUALIFY i = max(i) OVER (PARTITION BY style_id, rule_no, value)),
p AS (SELECT DISTINCT style_id, rule_no, unnest(key_patterns) AS pattern FROM r),
bits AS (
  SELECT style_id, rule_no, value, string_split(flags, ',') AS toks FROM last)
SELECT p.style_id, p.rule_no, p.pattern, b.value,
       CASE WHEN list_contains(b.toks, 'skip') THEN 0 ELSE
         COALESCE(list_sum(list_transform(list_distinct(b.toks), lambda t: CASE t
           WHEN 'main' THEN 1 WHEN 'with_name' THEN 2 WHEN 'with_name_key' THEN 4
           WHEN 'fallback' THEN 8 WHEN 'operator' THEN 16 WHEN 'name' THEN 32
           WHEN 'ref' THEN 64 WHEN 'address' THEN 128 WHEN 'house' THEN 256
           WHEN 'postcode' THEN 512 WHEN 'country' THEN 1024 WHEN 'extra' THEN 2048
           WHEN 'interpolation' THEN 4096 ELSE 0 END)), 0) END::INT AS flags
FROM p JOIN bits b USING (style_id, rule_no)
