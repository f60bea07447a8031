SELECT day, edge, len(sizes) AS gaps, sizes[(len(sizes) * 50 + 99) // 100] AS p50,
    sizes[(len(sizes) * 90 + 99) // 100] AS p90, sizes[(len(sizes) * 99 + 99) // 100] AS p99
FROM (
    SELECT day, edge, list_sort(list(abs(diff_minutes))) AS sizes
    FROM ${edge_diffs} WHERE diff_minutes != 0 GROUP BY ALL)
