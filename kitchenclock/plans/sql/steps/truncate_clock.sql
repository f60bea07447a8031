SELECT feed, time_text, substr(time_text, 1, 5) AS clock_text, count(*) AS uses
FROM (
    SELECT 'rule' AS feed, unnest([start_time, end_time]) AS time_text FROM ${delivery_rules}
    UNION ALL
    SELECT 'menu', unnest([start_time, end_time]) FROM ${filter_complete_blocks})
GROUP BY ALL
