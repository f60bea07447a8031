SELECT COLUMNS('_time$'), report_rows, is_out_of_range FROM ${compared_times}
