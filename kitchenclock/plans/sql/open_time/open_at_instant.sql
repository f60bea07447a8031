WITH known AS (
    SELECT * FROM (
        SELECT *, unnest([TIMESTAMPTZ '2024-03-10 07:30:00+00', TIMESTAMPTZ '2024-03-30 02:00:00+00']) AS instant
        FROM ${fetch_schedules})
    WHERE fetched_at <= instant
    QUALIFY row_number() OVER (PARTITION BY instant, feed, slug, brand ORDER BY fetched_at DESC, fetch_id DESC) = 1
), located AS (
    SELECT instant, feed, slug, brand, timezone(time_zone, instant) AS wall, unnest(list_append(schedule, NULL)) AS w
    FROM known JOIN kitchens ON b_name = slug JOIN metros USING (metro_id)
    WHERE time_zone IN (SELECT name FROM pg_timezone_names())
), checked AS (
    SELECT *, ((isodow(wall) - 1) * 1440 + hour(wall) * 60 + minute(wall))::INT AS local_minute,
        ((local_minute + 10080 - day_index * 1440) % 10080
            BETWEEN w.open_min AND w.close_min - 1 + if(w.close_min > w.open_min, 0, 1440)) IS TRUE AS is_open
    FROM located LEFT JOIN ${weekdays} d ON d.day = w.day
)
SELECT instant, slug, brand, local_minute, bool_or(is_open) FILTER (feed = 'rule') AS rule_open,
    bool_or(is_open) FILTER (feed = 'menu') AS menu_open
FROM checked
GROUP BY ALL
