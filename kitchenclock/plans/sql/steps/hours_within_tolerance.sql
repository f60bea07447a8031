SELECT COLUMNS('_time$'), report_rows, abs(open_diff) <= 5 AND abs(close_diff) <= 5 AS within_tolerance
FROM ${compared_times}
