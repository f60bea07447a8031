SELECT ['metro_day', 'metro', 'day', 'all'][grouping(metro_id, day) + 1] AS grain, metro_id, day,
    sum(COLUMNS('_rows$'))::BIGINT
FROM ${label_flags} LEFT JOIN kitchens ON b_name = slug
GROUP BY CUBE (metro_id, day)
HAVING count(*) > 0
