SELECT DISTINCT fetch_id, b_name, vb_name, catalog, rule_no, day_no::INT AS day_no, days[day_no + 1] AS day,
    substr(start_time, 1, 5) AS open_time, substr(end_time, 1, 5) AS close_time
FROM (SELECT *, unnest(range(greatest(len(days), 1))) AS day_no FROM ${catalog_rules})
