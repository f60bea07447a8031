SELECT edge, diff_minutes, abs(diff_minutes) AS gap_minutes, abs(diff_minutes) <= 5 AS within_tolerance,
    count(*) AS report_rows
FROM ${edge_diffs}
GROUP BY ALL
