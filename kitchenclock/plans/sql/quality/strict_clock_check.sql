SELECT slug, brand, feed, clock_text, count(*) AS report_rows
FROM (
    SELECT slug, brand, feed, unnest(list_distinct(times)) AS clock_text
    FROM (
        SELECT rule_slug AS slug, lower(virtual_restaurant_name) AS brand, unnest(['rule', 'menu']) AS feed,
            unnest([[rule_open_time, rule_close_time], [menu_open_time, menu_close_time]]) AS times
        FROM ${labelled_windows} WHERE is_out_of_range = 'Out of Range'))
ANTI JOIN ${valid_clocks} ON clock = clock_text
GROUP BY ALL
