-- For every download request, the lowest-position catalog row whose id equals the zone.
WITH c AS (
  SELECT region_id, min(position) AS position FROM region_catalog
  WHERE region_id IS NOT NULL AND region_id <> '' GROUP BY region_id),
first AS (SELECT r.position, r.region_id, r.pbf_url, r.bz2_url
          FROM region_catalog r JOIN c USING (region_id, position))
SELECT q.request_id, q.zone, f.position, f.region_id, f.pbf_url, f.bz2_url
FROM region_requests q LEFT JOIN first f ON q.zone = f.region_id
WHERE q.command = 'download'
