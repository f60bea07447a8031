WITH windows AS (SELECT * FROM ${feed_windows} WHERE slug IS NOT NULL AND brand IS NOT NULL),
fetches AS ${listed_fetches},
later AS (SELECT b_name AS slug, lower(vb_name) AS brand, unnest(days[2:]) AS day FROM ${delivery_rules}),
one_sided AS (
    SELECT slug, brand, day, if(min(feed) = 'rule', 'menu', 'rule') AS missing_feed, count(*) AS windows
    FROM windows WHERE day IS NOT NULL GROUP BY ALL HAVING count(DISTINCT feed) = 1
)
SELECT *,
    CASE
        WHEN [missing_feed, slug, brand] NOT IN (SELECT [feed, slug, brand] FROM fetches) THEN 'not_listed'
        WHEN [missing_feed, slug, brand] NOT IN (SELECT [feed, slug, brand] FROM fetches WHERE usable)
            THEN 'never_usable'
        WHEN missing_feed = 'rule' AND [slug, brand, day] IN (SELECT [slug, brand, day] FROM later) THEN 'later_weekday'
        WHEN [missing_feed, slug, brand] NOT IN (SELECT [feed, slug, brand] FROM windows) THEN 'no_hours'
        ELSE 'day_closed' END AS cause
FROM one_sided
