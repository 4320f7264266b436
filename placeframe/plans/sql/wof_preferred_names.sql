-- Place documents a load uses (regular '*geojson' members holding one JSON
-- object), their properties in document order with roles from the key ends.
-- preferred_names: per language, the first element of the last non-empty list ('' when
-- that element is not a string); an empty map when there is none.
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
n AS (
  SELECT rid, lang, pos,
         CASE WHEN json_type(value, '$[0]') = 'VARCHAR' THEN json_extract_string(value, '$[0]')
              ELSE '' END AS name
  FROM rl WHERE role = 'preferred_name' AND type = 'ARRAY' AND json_array_length(value) > 0),
last AS (SELECT rid, lang, arg_max(name, pos) AS name FROM n GROUP BY rid, lang),
maps AS (SELECT rid, map_from_entries(list({'k': lang, 'v': name})) AS mp FROM last GROUP BY rid)
SELECT doc.wof_id, COALESCE(maps.mp, MAP {}::MAP(VARCHAR, VARCHAR)) AS preferred_names
FROM doc LEFT JOIN maps USING (rid)
