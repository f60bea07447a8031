WITH RECURSIVE slugs AS (
    SELECT * FROM (
        SELECT b_name AS slug FROM rule_feed
        UNION SELECT b_name FROM menu_feed
        UNION SELECT unnest([old_slug, new_slug]) FROM slug_renames
        UNION SELECT unnest([rule_b_name, menu_b_name]) FROM match_reviews)
    WHERE slug IS NOT NULL
), links AS (
    SELECT unnest([old_slug, new_slug]) AS a, unnest([new_slug, old_slug]) AS b FROM slug_renames
    UNION SELECT unnest([rule_b_name, menu_b_name]), unnest([menu_b_name, rule_b_name])
        FROM match_reviews WHERE same_store
    UNION SELECT x.slug, y.slug FROM slugs x JOIN slugs y ON lower(x.slug) = lower(y.slug)
), reach AS (
    SELECT slug, slug AS other FROM slugs
    UNION
    SELECT slug, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT slug, min(other) AS group_slug, count(*) AS group_size FROM reach GROUP BY ALL
