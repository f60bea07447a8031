SELECT feed, fetch_id, slug, brand, fetched_at, unnest(schedule, recursive := true) FROM ${fetch_schedules}
