SELECT * FROM ${fetch_schedules}
QUALIFY row_number() OVER (PARTITION BY feed, slug, brand ORDER BY fetched_at DESC, fetch_id DESC) = 1
