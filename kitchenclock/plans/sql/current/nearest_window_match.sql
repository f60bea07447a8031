WITH windows AS ${current_windows}
SELECT w.*, o.open_min AS other_open_min, o.close_min AS other_close_min,
    least(abs(w.open_min - o.open_min), 1440 - abs(w.open_min - o.open_min))
        + least(abs(w.close_min - o.close_min), 1440 - abs(w.close_min - o.close_min)) AS distance_minutes
FROM windows w LEFT JOIN windows o ON w.slug = o.slug AND w.brand = o.brand AND w.day = o.day AND w.feed != o.feed
QUALIFY row_number() OVER (PARTITION BY w ORDER BY distance_minutes, o.open_min, o.close_min) = 1
