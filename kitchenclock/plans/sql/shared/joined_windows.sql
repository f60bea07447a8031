-- Every pair of windows and every unpaired one, with the differences at both ends.
SELECT rule_slug, r.virtual_restaurant_name AS rule_name, r.day AS rule_day,
    menu_slug, m.virtual_restaurant_name AS menu_name, m.day AS menu_day,
    rule_open_time, rule_close_time, menu_open_time, menu_close_time,
    ro.minutes - mo.minutes AS open_diff, rc.minutes - mc.minutes AS close_diff
FROM ${rule_feed_hours} r
FULL JOIN ${menu_feed_hours} m
    ON rule_slug = menu_slug AND r.day = m.day AND lower(r.virtual_restaurant_name) = lower(m.virtual_restaurant_name)
LEFT JOIN ${valid_clocks} ro ON ro.clock = rule_open_time
LEFT JOIN ${valid_clocks} rc ON rc.clock = rule_close_time
LEFT JOIN ${valid_clocks} mo ON mo.clock = menu_open_time
LEFT JOIN ${valid_clocks} mc ON mc.clock = menu_close_time
