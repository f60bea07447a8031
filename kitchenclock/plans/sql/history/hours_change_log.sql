WITH steps AS (
    SELECT *, lag(schedule) OVER (PARTITION BY feed, slug, brand ORDER BY fetched_at, fetch_id) AS previous
    FROM ${fetch_schedules}
)
SELECT feed, slug, brand, fetch_id, fetched_at AS changed_at,
    if(list_contains(schedule, w), 'added', 'removed') AS change_type, w.day, w.open_min, w.close_min
FROM (SELECT *, unnest(schedule || previous) AS w FROM steps WHERE previous IS NOT NULL)
WHERE list_contains(schedule, w) != list_contains(previous, w)
