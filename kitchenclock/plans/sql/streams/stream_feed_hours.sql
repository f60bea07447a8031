WITH distinct_rules AS (SELECT DISTINCT * FROM rule_feed), distinct_menus AS (SELECT DISTINCT * FROM menu_feed)
SELECT * FROM (
    WITH rule_feed AS (SELECT * FROM distinct_rules), menu_feed AS (SELECT * FROM distinct_menus)
    SELECT * EXCLUDE (slug, brand) FROM ${feed_windows})
