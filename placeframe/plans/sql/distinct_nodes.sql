-- One row per distinct node content with its copies, extracts and first arrival.
SELECT osm_id,
       (COALESCE(lat_offset, 0) + COALESCE(granularity, 100)::BIGINT * lat_raw)::DOUBLE * 1e-9 AS lat,
       (COALESCE(lon_offset, 0) + COALESCE(granularity, 100)::BIGINT * lon_raw)::DOUBLE * 1e-9 AS lon,
       tags,
       count(*) AS n_copies,
       list_sort(list(DISTINCT extract_id)) AS extract_ids,
       min(arrived_at) AS first_arrived
FROM osm_nodes
GROUP BY ALL
