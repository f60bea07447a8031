WITH dates AS (
    SELECT unnest(generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM ${distinct_fetches}
), states AS (
    SELECT report_date, slug, brand,
        last(schedule ORDER BY fetched_at, fetch_id) FILTER (feed = 'rule') AS rule,
        last(schedule ORDER BY fetched_at, fetch_id) FILTER (feed = 'menu') AS menu
    FROM dates LEFT JOIN ${fetch_schedules} ON fetch_date <= report_date
    GROUP BY ALL
)
SELECT report_date, count(*) FILTER (rule = menu) AS agreeing, count(*) FILTER (rule != menu) AS disagreeing,
    count(rule) FILTER (menu IS NULL) AS rule_only, count(menu) FILTER (rule IS NULL) AS menu_only
FROM states
GROUP BY ALL
