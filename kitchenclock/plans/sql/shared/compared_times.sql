-- Each combination of four times in the report.
SELECT COLUMNS('_time$'), open_diff, close_diff, is_out_of_range, count(*) AS report_rows
FROM ${labelled_windows}
GROUP BY ALL
