WITH per_feed AS (
    SELECT feed, slug, brand, count(*) AS fetches, min(f.fetched_at) AS first_seen, max(f.fetched_at) AS last_seen,
        CASE WHEN schedule IS NULL THEN 'failed' WHEN len(schedule) = 0 THEN 'no_hours' ELSE 'open' END AS state
    FROM ${listed_fetches} f LEFT JOIN ${current_schedules} USING (feed, slug, brand)
    GROUP BY ALL
)
SELECT slug, brand,
    coalesce(min(state) FILTER (feed = 'rule'), 'absent') AS rule_state,
    coalesce(min(state) FILTER (feed = 'menu'), 'absent') AS menu_state,
    coalesce(min(fetches) FILTER (feed = 'rule'), 0) AS rule_fetches,
    coalesce(min(fetches) FILTER (feed = 'menu'), 0) AS menu_fetches,
    min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM per_feed
GROUP BY ALL
