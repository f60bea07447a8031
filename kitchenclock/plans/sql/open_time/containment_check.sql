SELECT *,
    CASE
        WHEN outside_minutes IS NULL THEN 'unknown'
        WHEN outside_minutes = 0 THEN 'inside'
        WHEN outside_minutes <= 5 THEN 'nearly_inside'
        ELSE 'outside' END AS verdict
FROM (
    SELECT slug, brand, day, open_min, close_min,
        if(bool_or(known), count(*) FILTER (NOT on_menu)::INT, NULL) AS outside_minutes
    FROM ${window_minutes}
    JOIN ${listing_minutes} USING (slug, brand, minute)
    LEFT JOIN (SELECT *, true AS known FROM ${listings_on_both}) USING (slug, brand)
    WHERE feed = 'rule'
    GROUP BY ALL)
