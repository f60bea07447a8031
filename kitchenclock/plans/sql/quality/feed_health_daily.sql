SELECT feed, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS stored_rows,
    count(DISTINCT fetch_id) AS fetches,
    count(DISTINCT fetch_id) FILTER (NOT usable) AS failed_fetches,
    count(DISTINCT fetch_id) FILTER (b_name IS NULL OR vb_name IS NULL) AS unnamed_fetches,
    count(DISTINCT fetch_id) FILTER (epoch_us(loaded_at) - epoch_us(fetched_at) > 3600e6) AS late_fetches,
    floor(max(epoch_us(loaded_at) - epoch_us(fetched_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM ${feed_rows}
GROUP BY ALL
