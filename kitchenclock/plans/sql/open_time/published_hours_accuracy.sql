WITH graded AS (
    SELECT feed, fetch_id, slug, brand, confirmation_id, schedule, hours
    FROM ${fetch_schedules} JOIN confirmed_hours ON b_name = slug AND lower(vb_name) = brand
    WHERE hours IS NOT NULL AND valid_from <= fetched_at AND (fetched_at < valid_to) IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY feed, fetch_id ORDER BY confirmation_id DESC) = 1
), sides AS (
    SELECT feed, fetch_id, true AS published, w.day, w.open_min, w.close_min
    FROM (SELECT feed, fetch_id, unnest(schedule) AS w FROM graded)
    UNION ALL
    SELECT feed, fetch_id, false, lower(w.day), o.minutes, c.minutes
    FROM (SELECT feed, fetch_id, unnest(hours) AS w FROM graded)
    JOIN ${valid_clocks} o ON o.clock = substr(w.open_time, 1, 5)
    JOIN ${valid_clocks} c ON c.clock = substr(w.close_time, 1, 5)
), minutes AS (
    SELECT feed, fetch_id, minute, bool_and(published) AS false_open, NOT bool_or(published) AS false_closed
    FROM (
        SELECT feed, fetch_id, published,
            (day_index * 1440 + unnest(range(open_min, close_min + if(close_min > open_min, 0, 1440))))
                % 10080 AS minute
        FROM sides JOIN ${weekdays} USING (day))
    GROUP BY ALL
)
SELECT feed, fetch_id, slug, brand, confirmation_id, (count(*) FILTER (false_open))::INT AS false_open_minutes,
    (count(*) FILTER (false_closed))::INT AS false_closed_minutes
FROM graded LEFT JOIN minutes USING (feed, fetch_id)
GROUP BY ALL
