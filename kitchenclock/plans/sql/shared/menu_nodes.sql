-- Every menu of every menu-feed row.
SELECT fetch_id, b_name, vb_name, m.key AS menu_key, m.value AS menu
FROM ${feed_rows} f, json_each(f.doc, '$.data.menus') m
WHERE feed = 'menu' AND usable
