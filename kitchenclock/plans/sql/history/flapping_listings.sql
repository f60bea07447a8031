SELECT feed, slug, brand, count(*) AS versions, count(*) FILTER (is_flap) AS flaps,
    min(valid_from) FILTER (is_flap) AS first_flap_at, max(valid_from) FILTER (is_flap) AS last_flap_at
FROM (
    SELECT *, lag(schedule) OVER listing = lead(schedule) OVER listing
        AND epoch_us(valid_to) - epoch_us(valid_from) <= 72 * 3600000000 AS is_flap
    FROM ${schedule_runs}
    WINDOW listing AS (PARTITION BY feed, slug, brand ORDER BY version_no))
GROUP BY ALL
HAVING flaps > 0
