-- Members a place-document load cannot use, with the reason.
SELECT archive, member, CASE
    WHEN member_kind <> 'file' THEN 'not a file'
    WHEN NOT ends_with(member, 'geojson') THEN 'name'
    WHEN content IS NULL OR content = '' THEN 'empty'
    WHEN NOT json_valid(content) THEN 'malformed'
    WHEN json_type(CASE WHEN json_valid(content) THEN content END) <> 'OBJECT' THEN 'malformed'
  END AS reason
FROM wof_members
WHERE member_kind <> 'file' OR NOT ends_with(member, 'geojson')
   OR content IS NULL OR content = ''
   OR NOT json_valid(content)
   OR json_type(CASE WHEN json_valid(content) THEN content END) <> 'OBJECT'
