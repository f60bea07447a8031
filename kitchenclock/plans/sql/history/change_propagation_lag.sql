WITH changes AS (
    SELECT v.feed, v.slug, v.brand, version_no, valid_from AS changed_at, count(o.fetch_id) AS others,
        last(o.schedule = v.schedule ORDER BY o.fetched_at, o.fetch_id) FILTER (o.fetched_at <= valid_from) AS already,
        min(o.fetched_at) FILTER (
            o.schedule = v.schedule AND o.fetched_at > valid_from AND (valid_to IS NULL OR o.fetched_at < valid_to)
        ) AS seen_at
    FROM ${schedule_runs} v LEFT JOIN ${fetch_schedules} o ON v.slug = o.slug AND v.brand = o.brand AND v.feed != o.feed
    WHERE version_no > 1
    GROUP BY ALL
)
SELECT feed, slug, brand, version_no, changed_at,
    CASE
        WHEN others = 0 THEN 'not_listed'
        WHEN already THEN 'already'
        WHEN seen_at IS NOT NULL THEN 'followed'
        ELSE 'not_followed' END AS outcome,
    if(outcome = 'followed', (epoch_us(seen_at) - epoch_us(changed_at)) // 1000000, NULL) AS lag_seconds
FROM changes
