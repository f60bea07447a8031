SELECT coalesce(final_slug, slug) AS slug, brand, count(DISTINCT f.slug) AS source_slugs,
    last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (feed = 'rule') AS rule_fetch_id,
    last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (feed = 'menu') AS menu_fetch_id,
    CASE
        WHEN count(DISTINCT feed) = 1 THEN min(feed) || '_only'
        WHEN last(schedule ORDER BY fetched_at, fetch_id) FILTER (feed = 'rule')
            = last(schedule ORDER BY fetched_at, fetch_id) FILTER (feed = 'menu') THEN 'agree'
        ELSE 'differ' END AS status
FROM ${fetch_schedules} f LEFT JOIN ${resolve_slug_renames} USING (slug)
GROUP BY 1, 2
