WITH flaws AS (
    SELECT feed,
        [
            b_name IS NULL OR vb_name IS NULL,
            day IS NULL,
            day IS NOT NULL AND day_index IS NULL,
            open_time IS NULL OR close_time IS NULL,
            open_time IS DISTINCT FROM o.clock OR close_time IS DISTINCT FROM c.clock,
            length(o.clock) < 5 OR length(c.clock) < 5,
            c.minutes < o.minutes,
            c.minutes = o.minutes
        ] AS has
    FROM ${feed_windows}
    LEFT JOIN ${weekdays} USING (day)
    LEFT JOIN ${valid_clocks} o ON o.clock = open_time
    LEFT JOIN ${valid_clocks} c ON c.clock = close_time
), issues AS (
    SELECT feed, unnest(range(1, 9)) AS issue_no,
        unnest(['null_name', 'null_day', 'odd_day', 'null_time', 'invalid_clock', 'unpadded_clock', 'overnight',
            'equal_times']) AS issue
    FROM unnest(['rule', 'menu']) t(feed)
)
SELECT feed, issue, count(*) FILTER (has[issue_no]) AS windows, windows / nullif(count(has), 0) AS window_share
FROM issues LEFT JOIN flaws USING (feed)
GROUP BY feed, issue
