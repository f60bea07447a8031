WITH RECURSIVE nodes AS (
    SELECT feed, fetch_id, fetched_at, '$' AS json_path, doc AS node FROM ${feed_rows} WHERE doc IS NOT NULL
    UNION ALL
    SELECT feed, fetch_id, fetched_at,
        json_path || CASE
            WHEN json_type(node) = 'ARRAY' THEN '[]'
            WHEN feed = 'menu' AND json_path = '$.data.menus' THEN '.*'
            ELSE '.' || child.key END,
        child.value
    FROM (SELECT * FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')), json_each(node) child
)
SELECT feed, json_path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(node))
        ELSE 'number' END AS json_type,
    count(DISTINCT fetch_id) AS fetches, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes
GROUP BY ALL
