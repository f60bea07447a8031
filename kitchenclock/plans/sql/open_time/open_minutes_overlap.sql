SELECT slug, brand, count(*) FILTER (on_rule)::INT AS rule_minutes, count(*) FILTER (on_menu)::INT AS menu_minutes,
    count(*) FILTER (on_rule AND on_menu)::INT AS both_minutes, avg((on_rule AND on_menu)::INT) AS overlap_share
FROM ${listings_on_both} LEFT JOIN ${listing_minutes} USING (slug, brand)
GROUP BY ALL
