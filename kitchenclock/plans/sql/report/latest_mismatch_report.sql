WITH latest AS (
    SELECT feed, fetch_id, b_name, vb_name, response
    FROM ${feed_rows}
    WHERE usable AND slug IS NOT NULL AND brand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, slug, brand ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT * FROM (
    WITH rule_feed AS (SELECT * EXCLUDE (feed) FROM latest WHERE feed = 'rule'),
        menu_feed AS (SELECT * EXCLUDE (feed) FROM latest WHERE feed = 'menu')
    SELECT * FROM ${hours_mismatch_report})
ORDER BY virtual_restaurant_name NULLS FIRST, day NULLS FIRST
