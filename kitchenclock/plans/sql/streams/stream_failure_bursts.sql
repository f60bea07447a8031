WITH failures AS (
    SELECT *, epoch_us(fetched_at)
        - lag(epoch_us(fetched_at)) OVER (PARTITION BY feed, slug, brand ORDER BY fetched_at) AS gap
    FROM ${listed_fetches} WHERE NOT usable
)
SELECT feed, slug, brand, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures
FROM (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY feed, slug, brand ORDER BY fetched_at) AS burst
    FROM failures)
GROUP BY feed, slug, brand, burst
HAVING count(*) >= 2
