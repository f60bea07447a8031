-- Each run of a listing's successive fetches with equal schedules.
WITH marked AS (
    SELECT *, schedule IS DISTINCT FROM
        lag(schedule) OVER (PARTITION BY feed, slug, brand ORDER BY fetched_at, fetch_id) AS is_first
    FROM ${fetch_schedules}
), numbered AS (
    SELECT *,
        count(*) FILTER (is_first) OVER (PARTITION BY feed, slug, brand ORDER BY fetched_at, fetch_id) AS version_no
    FROM marked
), runs AS (
    SELECT feed, slug, brand, version_no, schedule, min(fetch_id) FILTER (is_first) AS first_fetch_id,
        min(fetched_at) AS valid_from, count(*) AS fetches
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY feed, slug, brand ORDER BY version_no) AS valid_to FROM runs
