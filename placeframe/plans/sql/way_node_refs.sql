-- Every node reference of every way, 0-based, and whether any node row has that id.
WITH refs AS (
  SELECT osm_id AS way_id, i - 1 AS pos, node_ids[i] AS node_id
  FROM (SELECT osm_id, node_ids, unnest(range(1, len(node_ids) + 1)) AS i FROM osm_ways)),
known AS (SELECT DISTINCT osm_id FROM osm_nodes)
SELECT way_id, pos::INT AS pos, node_id, known.osm_id IS NOT NULL AS node_known
FROM refs LEFT JOIN known ON refs.node_id = known.osm_id
