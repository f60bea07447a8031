SELECT feed, slug, brand, version_no, first_fetch_id, valid_from, valid_to, fetches, len(schedule) AS windows
FROM ${schedule_runs}
