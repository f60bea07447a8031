WITH lines AS ${line_members},
    rule_feed AS (SELECT line_id AS fetch_id, b_name, vb_name, response FROM lines WHERE feed = 'rule'),
    menu_feed AS (SELECT line_id AS fetch_id, b_name, vb_name, response FROM lines WHERE feed = 'menu')
SELECT * FROM ${hours_mismatch_report}
ORDER BY virtual_restaurant_name NULLS FIRST, day NULLS FIRST
