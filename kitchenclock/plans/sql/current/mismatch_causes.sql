SELECT slug, brand, day, shift_no,
    (rule_open_min - menu_open_min + 1440 + 719) % 1440 - 719 AS open_diff,
    (rule_close_min - menu_close_min + 1440 + 719) % 1440 - 719 AS close_diff,
    CASE
        WHEN open_diff = 0 AND list_sort([rule_close_min, menu_close_min]) = [0, 1439] THEN 'midnight_notation'
        WHEN abs(open_diff) <= 5 AND abs(close_diff) <= 5 THEN 'small_gap'
        WHEN open_diff IN (0, 720) AND close_diff IN (0, 720) THEN 'am_pm'
        WHEN open_diff = close_diff AND open_diff % 60 = 0 THEN 'zone_shift'
        WHEN close_diff = 0 THEN 'open_only'
        WHEN open_diff = 0 THEN 'close_only'
        ELSE 'both_ends' END AS cause
FROM ${paired_shift_report}
WHERE verdict LIKE 'Out%'
