-- Each usable fetch of a listing with its schedule as a sorted list.
SELECT feed, fetch_id, slug, brand, fetched_at, fetch_date, coalesce(schedule, []) AS schedule
FROM ${listed_fetches}
LEFT JOIN (
    SELECT feed, fetch_id, list_sort(list(struct_pack(day, open_min, close_min))) AS schedule
    FROM ${clean_windows} WHERE catalog = 'STANDARD_DELIVERY' GROUP BY ALL) USING (feed, fetch_id)
WHERE usable
