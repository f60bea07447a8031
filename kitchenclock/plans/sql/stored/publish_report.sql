SELECT is_out_of_range, day, count(*) AS report_rows, count(DISTINCT rule_slug) AS slugs
FROM ${labelled_windows}
GROUP BY ALL
