SELECT fetch_id, json_type(rule) = 'OBJECT' AS is_object,
    if(json_type(rule, '$.days_of_week') = 'ARRAY', len(days)::INT, NULL) AS days
FROM ${delivery_rules}
