SELECT b_name AS rule_slug, vb_name AS virtual_restaurant_name, days[1] AS day,
    substr(start_time, 1, 5) AS rule_open_time, substr(end_time, 1, 5) AS rule_close_time
FROM ${delivery_rules}
