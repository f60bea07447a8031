WITH settings AS (
    SELECT tolerance_minutes, unnest([false, true]) AS wrap_midnight
    FROM unnest([0, 1, 5, 10, 15, 30, 60]) t(tolerance_minutes)
)
SELECT settings.*, counts.*
FROM settings, LATERAL (
    SELECT count(*) FILTER (is_out_of_range = 'In Range') AS in_range_rows,
        count(*) FILTER (is_out_of_range LIKE 'Out%' AND is_near) AS near_rows,
        count(*) FILTER (is_out_of_range LIKE 'Out%' AND is_near IS NOT TRUE) AS out_of_range_rows,
        count(*) FILTER (is_out_of_range = 'Unknown') AS unknown_rows
    FROM (
        SELECT is_out_of_range,
            (abs(open_diff) <= tolerance_minutes OR wrap_midnight AND 1440 - abs(open_diff) <= tolerance_minutes)
            AND (abs(close_diff) <= tolerance_minutes OR wrap_midnight AND 1440 - abs(close_diff) <= tolerance_minutes)
                AS is_near
        FROM ${labelled_windows})) counts
