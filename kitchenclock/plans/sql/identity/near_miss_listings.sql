WITH one_sided AS (
    SELECT slug, brand, min(feed) AS feed, regexp_replace(lower(slug), '[^a-z0-9]', '', 'g') AS plain_slug,
        regexp_replace(brand, '[^a-z0-9]', '', 'g') AS plain_brand
    FROM ${listed_fetches}
    GROUP BY slug, brand
    HAVING count(DISTINCT feed) = 1 AND plain_slug != '' AND plain_brand != ''
)
SELECT r.slug AS rule_slug, r.brand AS rule_brand, m.slug AS menu_slug, m.brand AS menu_brand,
    levenshtein(r.plain_brand, m.plain_brand)::INT AS brand_edits
FROM one_sided r JOIN one_sided m USING (plain_slug)
WHERE r.feed = 'rule' AND m.feed = 'menu' AND brand_edits <= 2
