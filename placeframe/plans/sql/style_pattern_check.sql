-- Kind of every distinct key pattern and whether its style holds no invalid one.
WITH p AS (
  SELECT DISTINCT style_id, rule_no, unnest(key_patterns) AS pattern FROM style_rules),
k AS (
  SELECT *, CASE
      WHEN pattern IS NULL OR pattern = '' THEN 'invalid'
      WHEN strpos(pattern, '*') = 0 THEN 'exact'
      WHEN length(pattern) - length(replace(pattern, '*', '')) = 1
           AND ends_with(pattern, '*') AND length(pattern) > 1 THEN 'prefix'
      WHEN length(pattern) - length(replace(pattern, '*', '')) = 1
           AND starts_with(pattern, '*') AND length(pattern) > 1 THEN 'suffix'
      ELSE 'invalid' END AS kind
  FROM p)
SELECT style_id, rule_no, pattern, kind,
       bool_and(kind <> 'invalid') OVER (PARTITION BY style_id) AS style_valid
FROM k
