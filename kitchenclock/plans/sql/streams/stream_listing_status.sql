WITH current AS ${current_schedules}
SELECT slug, brand, r.fetch_id AS rule_fetch_id, m.fetch_id AS menu_fetch_id,
    CASE
        WHEN m.feed IS NULL THEN 'rule_only'
        WHEN r.feed IS NULL THEN 'menu_only'
        WHEN r.schedule = m.schedule THEN 'agree'
        ELSE 'differ' END AS status
FROM (SELECT * FROM current WHERE feed = 'rule') r
FULL JOIN (SELECT * FROM current WHERE feed = 'menu') m USING (slug, brand)
