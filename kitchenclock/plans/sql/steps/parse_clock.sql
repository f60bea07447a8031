SELECT clock_text, minutes, sum(uses)::BIGINT AS uses
FROM ${truncate_clock} LEFT JOIN ${valid_clocks} ON clock = clock_text
GROUP BY ALL
