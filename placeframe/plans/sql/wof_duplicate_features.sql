-- Feature ids held by more than one loaded document, with the archives holding them.
WITH m AS (
  SELECT archive, content AS j FROM wof_members
  WHERE member_kind = 'file' AND ends_with(member, 'geojson')
    AND content IS NOT NULL AND content <> '' AND json_valid(content)),
doc AS (
  SELECT archive,
         CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) ELSE 0 END AS wof_id
  FROM m WHERE json_type(j) = 'OBJECT')
SELECT wof_id, count(*) AS n, list_sort(list(DISTINCT archive)) AS archives
FROM doc GROUP BY wof_id HAVING count(*) > 1
