SELECT feed, slug, brand, min(minute) AS start_minute, max(minute) + 1 AS end_minute
FROM (
    SELECT *, minute - dense_rank() OVER (PARTITION BY feed, slug, brand ORDER BY minute) AS run
    FROM ${window_minutes})
GROUP BY feed, slug, brand, run
