WITH minutes AS (
    SELECT slug, minute, count(*) AS n, max(count(*)) OVER (PARTITION BY slug) AS peak
    FROM ${listing_minutes} GROUP BY slug, minute
)
SELECT slug, brands, count(*)::INT AS staffed_minutes, peak AS peak_brands, min(minute) FILTER (n = peak) AS peak_start,
    count(*) FILTER (n = peak)::INT AS peak_minutes
FROM minutes JOIN (SELECT slug, count(DISTINCT brand) AS brands FROM ${current_windows} GROUP BY ALL) USING (slug)
GROUP BY ALL
