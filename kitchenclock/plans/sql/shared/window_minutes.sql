-- One row per current window and minute of the week that it covers.
SELECT w.*,
    ((day_index * 1440 + unnest(range(open_min, close_min + if(close_min > open_min, 0, 1440)))) % 10080)::INT AS minute
FROM ${current_windows} w JOIN ${weekdays} USING (day)
