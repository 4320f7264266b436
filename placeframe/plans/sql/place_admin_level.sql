-- The last well-formed admin_level tag of each node row (sign and ASCII digits,
-- fitting a smallint), else 0.
WITH n AS (SELECT row_number() OVER () AS rid, osm_id, tags FROM osm_nodes),
t AS (
  SELECT rid, i, tags[i].value AS v
  FROM (SELECT rid, tags, unnest(range(1, len(tags) + 1)) AS i FROM n)
  WHERE tags[i].key = 'admin_level'
    AND regexp_full_match(tags[i].value, '[+-]?[0-9]+')
    AND TRY_CAST(tags[i].value AS SMALLINT) IS NOT NULL),
last AS (SELECT rid, arg_max(v, i) AS v FROM t GROUP BY rid)
SELECT n.osm_id, COALESCE(TRY_CAST(last.v AS SMALLINT), 0::SMALLINT) AS admin_level
FROM n LEFT JOIN last USING (rid)
