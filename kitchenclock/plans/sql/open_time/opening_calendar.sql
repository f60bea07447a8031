-- Every minute is put on each zone's wall clock. Minutes of one local date and one UTC offset make a stretch.
WITH held AS (
    SELECT feed, slug, brand, time_zone, schedule, epoch_us(fetched_at) AS valid_from,
        epoch_us(least(
            lead(fetched_at) OVER (PARTITION BY feed, slug, brand ORDER BY fetched_at, fetch_id),
            TIMESTAMPTZ '2024-04-08 00:00:00+00')) AS valid_to
    FROM ${fetch_schedules} JOIN kitchens ON b_name = slug JOIN metros USING (metro_id)
    WHERE time_zone IN (SELECT name FROM pg_timezone_names())
), minutes AS (
    SELECT *, timezone(time_zone, to_timestamp(instant // 1000000)) AS wall
    FROM (
        SELECT time_zone, unnest(range(min(valid_from) // 60000000 * 60000000, max(valid_to), 60000000)) AS instant
        FROM held GROUP BY time_zone)
), stretches AS (
    SELECT time_zone, isodow(wall) - 1 AS today, instant - epoch_us(wall) + epoch_us(wall::DATE) AS midnight,
        min(instant) AS start, max(instant) + 60000000 AS stop
    FROM minutes GROUP BY ALL
), day_parts AS (
    SELECT feed, slug, brand, time_zone, valid_from, valid_to, (day_index + later) % 7 AS today,
        (w.open_min - 1440 * later)::BIGINT * 60000000 AS since,
        (w.close_min + if(w.close_min > w.open_min, 0, 1440) - 1440 * later)::BIGINT * 60000000 AS until
    FROM (SELECT *, unnest([0, 1]) AS later FROM (SELECT *, unnest(schedule) AS w FROM held))
    JOIN ${weekdays} d ON d.day = w.day
), pieces AS (
    SELECT DISTINCT feed, slug, brand, greatest(valid_from, start, midnight + since) AS opens,
        least(valid_to, stop, midnight + until) AS closes
    FROM day_parts JOIN stretches USING (time_zone, today)
    WHERE opens < closes
), flagged AS (
    SELECT *, (opens <= max(closes) OVER (
        PARTITION BY feed, slug, brand ORDER BY opens, closes
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE AS is_first
    FROM pieces
), numbered AS (
    SELECT *, sum(is_first::INT) OVER (PARTITION BY feed, slug, brand ORDER BY opens, closes) AS period FROM flagged
)
SELECT feed, slug, brand, timezone('UTC', make_timestamp(min(opens))) AS opens_at,
    timezone('UTC', make_timestamp(max(closes))) AS closes_at
FROM numbered
GROUP BY feed, slug, brand, period
