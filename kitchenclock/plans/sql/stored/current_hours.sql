SELECT feed, slug, brand, fetched_at, w.day, w.open_min, w.close_min
FROM (SELECT *, unnest(if(len(schedule) = 0, [NULL], schedule)) AS w FROM ${current_schedules})
