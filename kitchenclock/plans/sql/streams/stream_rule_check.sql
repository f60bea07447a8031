SELECT fetch_id, slug, brand, day, r.open_min, r.close_min,
    CASE
        WHEN count(m.feed) = 0 THEN 'Unknown'
        WHEN bool_or(abs(r.open_min - m.open_min) <= 5 AND abs(r.close_min - m.close_min) <= 5)
            THEN 'Out of Range with 5 mins difference'
        ELSE 'Out of Range' END AS label
FROM ${clean_hours} r LEFT JOIN (SELECT * FROM ${current_windows} WHERE feed = 'menu') m USING (slug, brand, day)
WHERE r.feed = 'rule'
GROUP BY ALL
HAVING bool_or(r.open_min = m.open_min AND r.close_min = m.close_min) IS NOT TRUE
