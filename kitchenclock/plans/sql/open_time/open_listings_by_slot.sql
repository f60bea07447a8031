SELECT metro_id, minute AS slot_minute, count(*) FILTER (on_rule) AS rule_open, count(*) FILTER (on_menu) AS menu_open,
    count(*) FILTER (on_rule AND on_menu) AS both_open
FROM (SELECT metro_id, unnest(range(0, 10080, 30))::INT AS minute FROM metros)
LEFT JOIN (SELECT * FROM ${listing_minutes} JOIN kitchens ON b_name = slug) USING (metro_id, minute)
GROUP BY ALL
