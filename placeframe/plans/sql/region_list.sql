-- Catalog rows whose id, parent or name equals a list request's term, ignoring case.
WITH c AS (
  SELECT position, region_id, COALESCE(parent, '') AS parent, name FROM region_catalog
  WHERE region_id IS NOT NULL AND region_id <> ''),
q AS (
  SELECT request_id, lower(term) AS k FROM region_requests
  WHERE command = 'list' AND term IS NOT NULL AND term <> '')
SELECT DISTINCT q.request_id, c.position, c.region_id, c.parent, c.name
FROM q JOIN c ON q.k = lower(c.region_id) OR q.k = lower(c.parent) OR q.k = lower(c.name)
