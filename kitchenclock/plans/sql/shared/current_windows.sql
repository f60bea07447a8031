SELECT feed, slug, brand, unnest(schedule, recursive := true) FROM ${current_schedules}
