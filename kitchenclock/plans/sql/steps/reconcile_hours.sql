SELECT * EXCLUDE (open_diff, close_diff) FROM ${labelled_windows}
