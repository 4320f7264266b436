-- Download manifest line (format, file name, URL, status) per download request.
WITH c AS (
  SELECT region_id, min(position) AS position FROM region_catalog
  WHERE region_id IS NOT NULL AND region_id <> '' GROUP BY region_id),
first AS (SELECT r.region_id, r.pbf_url, r.bz2_url
          FROM region_catalog r JOIN c USING (region_id, position)),
j AS (
  SELECT q.request_id, q.zone, COALESCE(q.format, 'pbf') AS fmt, f.region_id,
         CASE COALESCE(q.format, 'pbf') WHEN 'pbf' THEN f.pbf_url WHEN 'bz2' THEN f.bz2_url END AS u
  FROM region_requests q LEFT JOIN first f ON q.zone = f.region_id
  WHERE q.command = 'download'),
s AS (
  SELECT *, CASE
      WHEN zone IS NULL OR zone = '' THEN 'empty zone'
      WHEN region_id IS NULL THEN 'unknown zone'
      WHEN fmt NOT IN ('pbf', 'bz2') THEN 'unknown format'
      WHEN u IS NULL OR u = '' THEN 'no url'
      ELSE 'ok' END AS status
  FROM j)
SELECT request_id, zone,
       CASE WHEN fmt IN ('pbf', 'bz2') THEN fmt END AS format_used,
       CASE WHEN status = 'ok' THEN region_id || '.osm.' || fmt END AS file_name,
       CASE WHEN status = 'ok' THEN u END AS url,
       status
FROM s
