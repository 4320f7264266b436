-- Every member of every relation, 0-based, as stored.
SELECT osm_id AS relation_id, (i - 1)::INT AS pos, members[i].id AS member_id,
       members[i].kind AS kind, members[i].role AS role
FROM (SELECT osm_id, members, unnest(range(1, len(members) + 1)) AS i FROM osm_relations)
