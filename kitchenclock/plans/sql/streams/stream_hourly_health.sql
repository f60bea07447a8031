SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS fetches,
    count(*) FILTER (NOT usable) AS failed_fetches, avg((NOT usable)::INT) AS failure_rate
FROM ${distinct_fetches}
GROUP BY ALL
