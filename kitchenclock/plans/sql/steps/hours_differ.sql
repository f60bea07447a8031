SELECT COLUMNS('_time$'), report_rows, NOT hours_equal AS hours_differ FROM ${hours_equal}
