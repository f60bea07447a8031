SELECT fetch_id, if(json_type(node) = 'ARRAY', json_array_length(node)::INT, NULL) AS rules
FROM (
    SELECT fetch_id, doc -> '$.availability_by_catalog.STANDARD_DELIVERY.schedule_rules' AS node
    FROM ${feed_rows} WHERE feed = 'rule')
