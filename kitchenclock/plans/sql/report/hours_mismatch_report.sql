SELECT * EXCLUDE (open_diff, close_diff) FROM ${labelled_windows}
ORDER BY virtual_restaurant_name NULLS FIRST, day NULLS FIRST
