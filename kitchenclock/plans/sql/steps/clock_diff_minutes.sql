SELECT COLUMNS('_time$'), report_rows, open_diff, close_diff FROM ${compared_times}
