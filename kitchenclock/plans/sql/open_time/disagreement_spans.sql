SELECT slug, brand, if(on_rule, 'rule', 'menu') AS open_feed, min(minute) AS start_minute, max(minute) + 1 AS end_minute
FROM (
    SELECT *, minute - row_number() OVER (PARTITION BY slug, brand, on_rule ORDER BY minute) AS run
    FROM ${listings_on_both} JOIN ${listing_minutes} USING (slug, brand)
    WHERE on_rule != on_menu)
GROUP BY slug, brand, on_rule, run
