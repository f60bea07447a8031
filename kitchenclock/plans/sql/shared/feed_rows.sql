-- Every row of both feeds with its listing, its parsed response and whether that is usable.
SELECT *, b_name AS slug, lower(vb_name) AS brand,
    coalesce(CASE feed
        WHEN 'rule' THEN json_type(doc, '$.availability_by_catalog') = 'OBJECT'
        ELSE json_type(doc, '$.data.menus') IN ('OBJECT', 'ARRAY') END, false) AS usable
FROM (
    SELECT *, try_cast(response AS JSON) AS doc
    FROM (SELECT 'rule' AS feed, * FROM rule_feed UNION ALL BY NAME SELECT 'menu' AS feed, * FROM menu_feed))
