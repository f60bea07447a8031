WITH minutes AS (SELECT *, (day, open_min, close_min) AS identity FROM ${window_minutes})
SELECT feed, slug, brand, w.day, w.open_min, w.close_min, count(DISTINCT o.identity) AS other_windows,
    count(DISTINCT minute)::INT AS shared_minutes
FROM minutes w JOIN minutes o USING (feed, slug, brand, minute)
WHERE w.identity != o.identity
GROUP BY ALL
