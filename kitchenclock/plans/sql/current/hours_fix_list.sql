WITH windows AS (SELECT * FROM ${current_windows} SEMI JOIN ${listings_on_both} USING (slug, brand))
SELECT slug, brand, if(feed = 'menu', 'add', 'remove') AS edit, day, open_min, close_min
FROM windows w
WHERE NOT EXISTS (
    SELECT 1 FROM windows o
    WHERE w.slug = o.slug AND w.brand = o.brand AND w.day = o.day AND w.feed != o.feed
        AND abs(w.open_min - o.open_min) <= 5 AND abs(w.close_min - o.close_min) <= 5)
