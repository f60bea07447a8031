SELECT feed, fetch_date, count(*) AS windows, count(DISTINCT fetch_id) AS fetches,
    count(DISTINCT (slug, brand)) AS listings,
    count(*) FILTER (make_timestamp(epoch_us(loaded_at))::DATE > fetch_date) AS late_windows
FROM ${clean_hours} JOIN ${listed_fetches} USING (feed, fetch_id, slug, brand)
GROUP BY ALL
