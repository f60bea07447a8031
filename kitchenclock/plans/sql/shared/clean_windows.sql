-- The distinct clean windows of each fetch and catalog. Menus count as the delivery catalog.
SELECT DISTINCT feed, fetch_id, catalog, day, o.minutes AS open_min, c.minutes AS close_min
FROM (
    SELECT 'rule' AS feed, fetch_id, catalog, unnest(days) AS day, start_time, end_time FROM ${catalog_rules}
    UNION ALL
    SELECT 'menu', fetch_id, 'STANDARD_DELIVERY', day, start_time, end_time FROM ${active_flags})
JOIN ${weekdays} USING (day)
JOIN ${valid_clocks} o ON o.clock = substr(start_time, 1, 5)
JOIN ${valid_clocks} c ON c.clock = substr(end_time, 1, 5)
