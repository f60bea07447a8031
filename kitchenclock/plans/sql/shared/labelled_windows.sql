-- The report's rows with the differences at both ends.
SELECT slug AS rule_slug, coalesce(rule_name, menu_name) AS virtual_restaurant_name, slug AS menu_slug,
    coalesce(rule_day, menu_day) AS day, rule_open_time, rule_close_time, menu_open_time, menu_close_time,
    CASE
        WHEN same_open AND same_close THEN 'In Range'
        WHEN same_open IS NOT FALSE AND same_close IS NOT FALSE THEN 'Unknown'
        WHEN open_diff BETWEEN -5 AND 5 AND close_diff BETWEEN -5 AND 5 THEN 'Out of Range with 5 mins difference'
        ELSE 'Out of Range' END AS is_out_of_range,
    open_diff, close_diff
FROM (
    SELECT *, coalesce(rule_slug, menu_slug) AS slug,
        rule_open_time = menu_open_time AS same_open, rule_close_time = menu_close_time AS same_close
    FROM ${joined_windows})
