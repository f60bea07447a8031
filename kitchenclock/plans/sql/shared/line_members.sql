-- Every export line with those of its members that have the right type.
SELECT line_id, line, json_type(doc) = 'OBJECT' AS is_object,
    if(json_type(doc, '$.feed') = 'VARCHAR', doc ->> '$.feed', NULL) AS feed,
    if(json_type(doc, '$.b_name') = 'VARCHAR', doc ->> '$.b_name', NULL) AS b_name,
    if(json_type(doc, '$.vb_name') = 'VARCHAR', doc ->> '$.vb_name', NULL) AS vb_name,
    if(regexp_full_match(doc ->> '$.fetched_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ'),
        try_cast(doc ->> '$.fetched_at' AS TIMESTAMPTZ), NULL) AS fetched_at,
    if(json_type(doc, '$.response') = 'OBJECT', doc ->> '$.response', NULL) AS response
FROM (SELECT *, try_cast(line AS JSON) AS doc FROM feed_lines)
