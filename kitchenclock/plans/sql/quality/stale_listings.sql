SELECT feed, slug, brand, last_usable_at, age // 3600000000 AS age_hours, last_tried_at
FROM (
    SELECT *, (SELECT epoch_us(max(fetched_at)) FROM ${feed_rows}) - epoch_us(last_usable_at) AS age
    FROM (
        SELECT feed, slug, brand, max(fetched_at) FILTER (usable) AS last_usable_at, max(fetched_at) AS last_tried_at
        FROM ${listed_fetches} GROUP BY ALL))
WHERE age IS NULL OR age > 168 * 3600000000
