-- Place documents a load uses (regular '*geojson' members holding one JSON
-- object), their properties in document order with roles from the key ends.
-- The six ancestor ids from the first element of the first 'wof:hierarchy'
-- array: 0 for a missing or non-integer level; all NULL without a non-empty array.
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
first_h AS (SELECT rid, arg_min(value, pos) AS hv FROM rl WHERE key = 'wof:hierarchy' GROUP BY rid),
h AS (
  SELECT rid, json_type(hv) = 'ARRAY' AND json_array_length(hv) > 0 AS present,
         json_extract(hv, '$[0]') AS el
  FROM first_h)
SELECT doc.wof_id,
       CASE WHEN h.present THEN CASE WHEN json_type(h.el, '$.continent_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(h.el, '$.continent_id') AS BIGINT) ELSE 0 END END AS continent_id,
       CASE WHEN h.present THEN CASE WHEN json_type(h.el, '$.country_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(h.el, '$.country_id') AS BIGINT) ELSE 0 END END AS country_id,
       CASE WHEN h.present THEN CASE WHEN json_type(h.el, '$.county_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(h.el, '$.county_id') AS BIGINT) ELSE 0 END END AS county_id,
       CASE WHEN h.present THEN CASE WHEN json_type(h.el, '$.locality_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(h.el, '$.locality_id') AS BIGINT) ELSE 0 END END AS locality_id,
       CASE WHEN h.present THEN CASE WHEN json_type(h.el, '$.region_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(h.el, '$.region_id') AS BIGINT) ELSE 0 END END AS region_id,
       CASE WHEN h.present THEN CASE WHEN json_type(h.el, '$.macroregion_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(h.el, '$.macroregion_id') AS BIGINT) ELSE 0 END END AS macroregion_id
FROM doc LEFT JOIN h USING (rid)
