SELECT fetch_id, coalesce(s.n, 0)::INT AS sections, coalesce(b.n, 0)::INT AS blocks
FROM ${feed_rows}
LEFT JOIN (SELECT fetch_id, count(DISTINCT (menu_key, section_no)) AS n FROM ${section_nodes} GROUP BY ALL) s
    USING (fetch_id)
LEFT JOIN (SELECT fetch_id, count(DISTINCT (menu_key, section_no, block_no)) AS n FROM ${block_nodes} GROUP BY ALL) b
    USING (fetch_id)
WHERE feed = 'menu' AND usable
