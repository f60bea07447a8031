SELECT COLUMNS('_time$'), report_rows,
    rule_open_time = menu_open_time AND rule_close_time = menu_close_time AS hours_equal
FROM ${compared_times}
