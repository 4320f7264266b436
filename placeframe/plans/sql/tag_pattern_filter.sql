-- Tags whose key is 'name', starts with 'name:' or ends with 'source', in order.
SELECT osm_id,
       list_filter(tags, lambda t: COALESCE(t.key = 'name' OR starts_with(t.key, 'name:')
                                       OR ends_with(t.key, 'source'), false)) AS tags
FROM osm_nodes
