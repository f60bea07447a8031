SELECT * EXCLUDE (open_diff, close_diff), count(*) AS copies FROM ${joined_windows} GROUP BY ALL
