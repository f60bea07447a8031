WITH shifts AS (
    SELECT *, row_number() OVER (PARTITION BY feed, slug, brand, day ORDER BY open_min, close_min)::INT AS shift_no
    FROM ${current_windows}
)
SELECT slug, brand, day, shift_no, r.open_min AS rule_open_min, r.close_min AS rule_close_min,
    m.open_min AS menu_open_min, m.close_min AS menu_close_min,
    CASE
        WHEN m.feed IS NULL THEN 'Rule only'
        WHEN r.feed IS NULL THEN 'Menu only'
        WHEN r.open_min = m.open_min AND r.close_min = m.close_min THEN 'In Range'
        WHEN abs(r.open_min - m.open_min) NOT BETWEEN 6 AND 1434
            AND abs(r.close_min - m.close_min) NOT BETWEEN 6 AND 1434
            THEN 'Out of Range with 5 mins difference'
        ELSE 'Out of Range' END AS verdict
FROM (SELECT * FROM shifts WHERE feed = 'rule') r
FULL JOIN (SELECT * FROM shifts WHERE feed = 'menu') m USING (slug, brand, day, shift_no)
