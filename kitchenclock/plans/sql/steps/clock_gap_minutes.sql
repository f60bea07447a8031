SELECT COLUMNS('_time$'), report_rows, abs(open_diff) AS open_gap, abs(close_diff) AS close_gap FROM ${compared_times}
