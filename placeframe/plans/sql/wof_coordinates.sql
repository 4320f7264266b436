-- Place documents a load uses (regular '*geojson' members holding one JSON
-- object), their properties in document order with roles from the key ends.
-- The first non-zero JSON number under a latitude key, and under a longitude key.
WITH m AS (
  SELECT row_number() OVER () AS rid, archive, content AS j FROM wof_members
  WHERE member_kind = 'file' AND ends_with(member, 'geojson')
    AND content IS NOT NULL AND content <> '' AND json_valid(content)),
doc AS (
  SELECT rid, archive, j,
         CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) ELSE 0 END AS wof_id
  FROM m WHERE json_type(j) = 'OBJECT'),
p AS (
  SELECT doc.rid, je.key, je.value, je.type,
         (row_number() OVER (PARTITION BY doc.rid ORDER BY je.id) - 1)::INT AS pos
  FROM doc, json_each(doc.j, '$.properties') je),
r AS (
  SELECT *, CASE
      WHEN length(key) >= 9 AND ends_with(key, 'atitude') THEN 'latitude'
      WHEN length(key) >= 10 AND ends_with(key, 'ongitude') THEN 'longitude'
      WHEN length(key) >= 8 AND ends_with(key, 'country') THEN 'country'
      WHEN regexp_matches(key, ':([^:]*)_x_preferred$') THEN 'preferred_name'
      WHEN regexp_matches(key, ':([^:]*)_x_variant$') THEN 'variant_name'
      ELSE 'other' END AS role
  FROM p),
rl AS (
  SELECT *, CASE role
      WHEN 'preferred_name' THEN regexp_extract(key, ':([^:]*)_x_preferred$', 1)
      WHEN 'variant_name' THEN regexp_extract(key, ':([^:]*)_x_variant$', 1) END AS lang
  FROM r),
num AS (
  SELECT rid, role, pos, TRY_CAST(value AS DOUBLE) AS x FROM rl
  WHERE role IN ('latitude', 'longitude') AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND TRY_CAST(value AS DOUBLE) <> 0),
coord AS (
  SELECT rid, arg_min(x, pos) FILTER (WHERE role = 'latitude') AS latitude,
         min(pos) FILTER (WHERE role = 'latitude') AS lat_pos,
         arg_min(x, pos) FILTER (WHERE role = 'longitude') AS longitude,
         min(pos) FILTER (WHERE role = 'longitude') AS lon_pos
  FROM num GROUP BY rid),
cc AS (
  SELECT rid, arg_min(json_extract_string(value, '$'), pos) AS country_code, min(pos) AS cc_pos
  FROM rl WHERE role = 'country' AND type = 'VARCHAR' AND json_extract_string(value, '$') <> ''
  GROUP BY rid)
SELECT doc.wof_id, coord.latitude, coord.longitude FROM doc LEFT JOIN coord USING (rid)
