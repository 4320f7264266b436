-- Point text of every node row, latitude first and longitude first, six decimals.
WITH d AS (
  SELECT osm_id,
         (COALESCE(lat_offset, 0) + COALESCE(granularity, 100)::BIGINT * lat_raw)::DOUBLE * 1e-9 AS lat,
         (COALESCE(lon_offset, 0) + COALESCE(granularity, 100)::BIGINT * lon_raw)::DOUBLE * 1e-9 AS lon
  FROM osm_nodes)
SELECT osm_id,
       'SRID=4326;POINT(' || printf('%.6f', lat) || ' ' || printf('%.6f', lon) || ')' AS lat_lon,
       'SRID=4326;POINT(' || printf('%.6f', lon) || ' ' || printf('%.6f', lat) || ')' AS lon_lat
FROM d
