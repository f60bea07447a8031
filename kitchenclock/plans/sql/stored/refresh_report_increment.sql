WITH early_rules AS (SELECT * FROM rule_feed WHERE loaded_at < TIMESTAMPTZ '2024-03-29 00:00:00+00'),
early_menus AS (SELECT * FROM menu_feed WHERE loaded_at < TIMESTAMPTZ '2024-03-29 00:00:00+00'),
early_report AS (
    WITH rule_feed AS (SELECT * FROM early_rules), menu_feed AS (SELECT * FROM early_menus)
    SELECT * FROM ${reconcile_hours}
)
SELECT * EXCLUDE (is_early), count(*) FILTER (is_early) AS copies_before, count(*) FILTER (NOT is_early) AS copies_after
FROM (SELECT *, true AS is_early FROM early_report UNION ALL SELECT *, false FROM ${reconcile_hours})
GROUP BY ALL
HAVING copies_before != copies_after
