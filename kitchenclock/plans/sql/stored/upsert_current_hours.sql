WITH stored AS ${current_hours}, accepted AS (
    SELECT feed, line_id AS fetch_id, b_name, vb_name, response, fetched_at, fetched_at AS loaded_at
    FROM ${line_members}
    WHERE line_id IN (SELECT line_id FROM ${ingest_feed_lines} WHERE status = 'accepted')
), delivered AS (
    WITH rule_feed AS (SELECT * EXCLUDE (feed) FROM accepted WHERE feed = 'rule'),
        menu_feed AS (SELECT * EXCLUDE (feed) FROM accepted WHERE feed = 'menu')
    SELECT * FROM ${current_hours}
), changed AS (
    SELECT d.*, if(stored_at IS NULL, 'inserted', 'replaced') AS origin
    FROM delivered d
    LEFT JOIN (SELECT DISTINCT feed, slug, brand, fetched_at AS stored_at FROM stored) USING (feed, slug, brand)
    WHERE stored_at IS NULL OR fetched_at > stored_at
)
SELECT * FROM changed
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN changed USING (feed, slug, brand)
