WITH days AS (
    SELECT feed, slug, brand, day,
        string_agg(printf('%02d:%02d-%02d:%02d', open_min // 60, open_min % 60, close_min // 60, close_min % 60), ','
            ORDER BY open_min, close_min) AS hours
    FROM ${current_hours} GROUP BY ALL
)
SELECT feed, slug, brand, coalesce(COLUMNS('day$'), 'closed')
FROM days PIVOT (min(hours) FOR day IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'))
