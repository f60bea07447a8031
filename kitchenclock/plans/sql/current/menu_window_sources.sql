SELECT DISTINCT slug, brand, menu_key, section_no, section_title, block_no, day,
    substr(start_time, 1, 5) AS open_time, substr(end_time, 1, 5) AS close_time
FROM ${active_flags} JOIN ${latest_responses} USING (fetch_id)
WHERE feed = 'menu' AND day IS NOT NULL
