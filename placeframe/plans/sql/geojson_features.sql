-- Feature id and property keys in document order of every document member.
WITH m AS (
  SELECT archive, member, CASE WHEN json_valid(content) THEN content END AS j
  FROM wof_members
  WHERE member_kind = 'file' AND ends_with(member, 'geojson')
    AND content IS NOT NULL AND content <> ''),
d AS (SELECT archive, member, j, COALESCE(json_type(j) <> 'OBJECT', true) AS corrupt FROM m)
SELECT archive, member,
       CASE WHEN NOT corrupt THEN
         CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) ELSE 0 END END AS wof_id,
       CASE WHEN NOT corrupt THEN
         CASE WHEN json_type(j, '$.properties') = 'OBJECT'
              THEN json_keys(j, '$.properties') ELSE []::VARCHAR[] END END AS property_keys,
       corrupt
FROM d
