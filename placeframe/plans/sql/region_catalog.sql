-- Catalog rows with an id, blank parent as '', missing country codes as an empty list.
SELECT position, region_id, COALESCE(parent, '') AS parent, name,
       COALESCE(country_codes, []::VARCHAR[]) AS country_codes, pbf_url, bz2_url
FROM region_catalog
WHERE region_id IS NOT NULL AND region_id <> ''
