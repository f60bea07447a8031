-- One row per listing and minute of the week that is open on either feed.
SELECT slug, brand, minute, bool_or(feed = 'rule') AS on_rule, bool_or(feed = 'menu') AS on_menu
FROM ${window_minutes}
GROUP BY ALL
