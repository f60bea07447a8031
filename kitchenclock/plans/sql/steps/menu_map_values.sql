SELECT fetch_id,
    if(json_type(menu, '$.sections') = 'ARRAY', json_array_length(menu, '$.sections')::INT, NULL) AS sections
FROM ${menu_nodes}
