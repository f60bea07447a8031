WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY feed, brand) AS brand_listings,
        count(*) OVER (PARTITION BY feed, brand, schedule) AS holders
    FROM ${current_schedules} WHERE len(schedule) > 0
), standards AS (
    SELECT feed, brand, holders AS standard_listings, schedule AS standard FROM held
    QUALIFY row_number() OVER (PARTITION BY feed, brand ORDER BY holders DESC, slug) = 1
)
SELECT feed, brand, slug, brand_listings, standard_listings,
    len(schedule) - len(list_intersect(schedule, standard)) AS extra_windows,
    len(standard) - len(list_intersect(schedule, standard)) AS missing_windows
FROM held JOIN standards USING (feed, brand)
WHERE brand_listings >= 3
