WITH current AS ${current_schedules}, catalogs AS (
    SELECT DISTINCT fetch_id, unnest(json_keys(doc, '$.availability_by_catalog')) AS catalog
    FROM ${feed_rows} WHERE feed = 'rule' AND usable
), counts AS (
    SELECT r.slug, r.brand, c.catalog, count(w.day) AS catalog_windows, len(m.schedule) AS menu_windows,
        count(*) FILTER (list_contains(m.schedule, struct_pack(w.day, w.open_min, w.close_min))) AS shared_windows
    FROM current r
    JOIN current m ON (r.slug, r.brand) = (m.slug, m.brand) AND r.feed = 'rule' AND m.feed = 'menu'
    JOIN catalogs c ON c.fetch_id = r.fetch_id
    LEFT JOIN ${clean_windows} w ON w.feed = 'rule' AND w.fetch_id = r.fetch_id AND w.catalog = c.catalog
    GROUP BY ALL
)
SELECT *, shared_windows = catalog_windows AND shared_windows = menu_windows AS agrees FROM counts
