SELECT *, rank() OVER (ORDER BY mismatched_kitchens DESC) AS brand_rank
FROM (
    SELECT brand, count(*) AS report_rows, count(DISTINCT slug) AS kitchens,
        count(DISTINCT slug) FILTER (out_of_range_rows = 1) AS mismatched_kitchens,
        avg(out_of_range_rows) FILTER (unknown_rows = 0) AS mismatch_rate
    FROM ${label_flags} WHERE brand IS NOT NULL GROUP BY ALL)
