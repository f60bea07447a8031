SELECT metro_id, metro_name,
    row_number() OVER (PARTITION BY metro_id ORDER BY one_sided_minutes DESC, slug, brand)::INT AS place,
    slug, brand, one_sided_minutes
FROM (SELECT *, rule_minutes + menu_minutes - 2 * both_minutes AS one_sided_minutes FROM ${open_minutes_overlap})
JOIN kitchens ON b_name = slug
JOIN metros USING (metro_id)
WHERE one_sided_minutes > 0
QUALIFY place <= 10
