WITH entries AS ${project_window_fields}, copies AS (SELECT fetch_id, count(*) AS n FROM menu_feed GROUP BY ALL)
SELECT fetch_id, (count(*) OVER (PARTITION BY fetch_id) // n)::INT AS window_count, start_time, end_time, day
FROM entries JOIN copies USING (fetch_id)
UNION ALL
SELECT fetch_id, 0, NULL, NULL, NULL FROM menu_feed ANTI JOIN entries USING (fetch_id)
