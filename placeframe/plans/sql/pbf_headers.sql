-- One header row per extract file; bbox in degrees; whether a loader accepts the file.
SELECT file_id, file_name,
       bbox_left::DOUBLE * 1e-9 AS "left", bbox_right::DOUBLE * 1e-9 AS "right",
       bbox_top::DOUBLE * 1e-9 AS top, bbox_bottom::DOUBLE * 1e-9 AS bottom,
       required_features, optional_features, writer, source, replication_time, sequence,
       replication_url,
       len(list_filter(required_features,
                       lambda f: f NOT IN ('OsmSchema-V0.6', 'DenseNodes'))) = 0 AS supported
FROM extract_files
