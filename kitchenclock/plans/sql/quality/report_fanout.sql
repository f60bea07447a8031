SELECT row_number() OVER (ORDER BY report_rows DESC, slug, brand)::INT AS place, *
FROM (
    SELECT slug, brand, count(*) FILTER (feed = 'rule') AS rule_windows, count(*) FILTER (feed = 'menu') AS menu_windows
    FROM ${feed_windows} GROUP BY ALL)
JOIN (SELECT slug, brand, count(*) AS report_rows FROM ${label_flags} GROUP BY ALL) USING (slug, brand)
QUALIFY place <= 100
