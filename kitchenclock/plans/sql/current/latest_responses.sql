WITH fetches AS ${listed_fetches}, chosen AS (
    SELECT * FROM fetches WHERE usable
    QUALIFY row_number() OVER (PARTITION BY feed, slug, brand ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT feed, slug, brand, c.vb_name, c.fetch_id, c.fetched_at, count(*) FILTER (f.usable) AS usable_fetches,
    count(*) FILTER ((f.fetched_at, f.fetch_id) > (c.fetched_at, c.fetch_id)) AS later_failures
FROM chosen c JOIN fetches f USING (feed, slug, brand)
GROUP BY ALL
