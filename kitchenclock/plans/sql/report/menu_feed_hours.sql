SELECT b_name AS menu_slug, vb_name AS virtual_restaurant_name, day,
    substr(start_time, 1, 5) AS menu_open_time, substr(end_time, 1, 5) AS menu_close_time
FROM ${active_flags}
