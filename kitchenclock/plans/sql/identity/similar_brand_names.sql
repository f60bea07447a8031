WITH pieces AS (
    SELECT DISTINCT brand, on_menu, substr(brand, unnest(range(1, length(brand) - 1)), 3) AS piece
    FROM (SELECT brand, bool_or(feed = 'menu') AS on_menu FROM ${feed_rows} GROUP BY ALL)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY brand) AS size FROM pieces
)
SELECT r.brand AS rule_brand, m.brand AS menu_brand, count(*) / (min(r.size + m.size) - count(*)) AS similarity
FROM sized r JOIN sized m USING (piece)
WHERE NOT r.on_menu AND m.on_menu
GROUP BY ALL
HAVING similarity >= 0.6
