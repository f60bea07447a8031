SELECT line_id, status, if(status = 'accepted', COLUMNS(['feed', 'b_name', 'vb_name', 'fetched_at']), NULL)
FROM (
    SELECT *,
        CASE
            WHEN is_object IS NOT TRUE THEN 'not_json'
            WHEN feed IS NULL OR feed NOT IN ('rule', 'menu') THEN 'bad_feed'
            WHEN b_name IS NULL OR vb_name IS NULL THEN 'no_listing'
            WHEN fetched_at IS NULL THEN 'bad_time'
            WHEN response IS NULL THEN 'no_response'
            WHEN line_id > min(line_id) OVER (PARTITION BY line) THEN 'repeat'
            ELSE 'accepted' END AS status
    FROM ${line_members})
