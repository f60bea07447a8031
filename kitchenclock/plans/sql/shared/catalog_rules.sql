-- Every rule of every catalog of every rule-feed row, with its uncut times and lower-cased weekdays.
SELECT fetch_id, b_name, vb_name, c.key AS catalog, r.key::INT AS rule_no, r.value AS rule,
    json_value(r.value, '$.from') ->> '$' AS start_time,
    json_value(r.value, '$.to') ->> '$' AS end_time,
    [lower(json_value(d, '$') ->> '$') FOR d IN json_extract(r.value, '$.days_of_week[*]')] AS days
FROM ${feed_rows} f, json_each(f.doc, '$.availability_by_catalog') c, json_each(c.value, '$.schedule_rules') r
WHERE feed = 'rule' AND usable AND json_type(c.value, '$.schedule_rules') = 'ARRAY'
