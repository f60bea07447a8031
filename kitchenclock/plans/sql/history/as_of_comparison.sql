WITH fetches AS ${fetch_schedules}
SELECT f.feed, f.fetch_id, f.slug, f.brand, o.fetch_id AS other_fetch_id,
    (epoch_us(f.fetched_at) - epoch_us(o.fetched_at)) // 1000000 AS age_seconds,
    list_unique(f.schedule || o.schedule)::BIGINT - len(o.schedule) AS extra_windows,
    extra_windows + len(o.schedule) - len(f.schedule) AS missing_windows
FROM fetches f
LEFT JOIN fetches o ON f.slug = o.slug AND f.brand = o.brand AND f.feed != o.feed AND o.fetched_at <= f.fetched_at
QUALIFY row_number() OVER (PARTITION BY f.feed, f.fetch_id ORDER BY o.fetched_at DESC, o.fetch_id DESC) = 1
