-- Degrees of every node row: the exact 64-bit sum, then times 1e-9.
SELECT osm_id,
       (COALESCE(lat_offset, 0) + COALESCE(granularity, 100)::BIGINT * lat_raw)::DOUBLE * 1e-9 AS lat,
       (COALESCE(lon_offset, 0) + COALESCE(granularity, 100)::BIGINT * lon_raw)::DOUBLE * 1e-9 AS lon
FROM osm_nodes
