-- The windows that go into the report, from every row of both feeds.
SELECT feed, fetch_id, b_name, vb_name, b_name AS slug, lower(vb_name) AS brand, day,
    substr(start_time, 1, 5) AS open_time, substr(end_time, 1, 5) AS close_time
FROM (
    SELECT 'rule' AS feed, fetch_id, b_name, vb_name, days[1] AS day, start_time, end_time FROM ${delivery_rules}
    UNION ALL
    SELECT 'menu', fetch_id, b_name, vb_name, day, start_time, end_time FROM ${active_flags})
