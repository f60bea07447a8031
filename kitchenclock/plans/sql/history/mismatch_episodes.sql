WITH fetches AS ${fetch_schedules}, states AS (
    SELECT slug, brand, instant,
        last(schedule ORDER BY fetched_at, fetch_id) FILTER (feed = 'rule') AS rule,
        last(schedule ORDER BY fetched_at, fetch_id) FILTER (feed = 'menu') AS menu
    FROM (SELECT DISTINCT slug, brand, fetched_at AS instant FROM fetches) JOIN fetches USING (slug, brand)
    WHERE fetched_at <= instant
    GROUP BY ALL
), steps AS (
    SELECT *, lag(rule) OVER listing AS old_rule, lag(menu) OVER listing AS old_menu,
        min(instant) FILTER (rule = menu) OVER (listing ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at
    FROM states
    WINDOW listing AS (PARTITION BY slug, brand ORDER BY instant)
)
SELECT slug, brand, instant AS started_at, ended_at,
    CASE WHEN rule = old_rule THEN 'menu' WHEN menu = old_menu THEN 'rule' ELSE 'both' END AS opened_by
FROM steps
WHERE rule != menu AND (old_rule != old_menu) IS NOT TRUE
