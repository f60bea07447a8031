-- Every hour block with its uncut times, its number of day flags and whether both times are truthy.
SELECT s.* EXCLUDE (section), b.key::INT AS block_no, b.value AS block,
    CASE WHEN json_type(s.section, '$.title') = 'VARCHAR' THEN s.section ->> '$.title' END AS section_title,
    json_value(b.value, '$.startTime') ->> '$' AS start_time,
    json_value(b.value, '$.endTime') ->> '$' AS end_time,
    CASE WHEN json_type(b.value, '$.daysBitArray') = 'ARRAY'
        THEN json_array_length(b.value, '$.daysBitArray')::INT END AS flags,
    coalesce((b.value -> '$.startTime')::VARCHAR, 'null') NOT IN ${falsy_json}
        AND coalesce((b.value -> '$.endTime')::VARCHAR, 'null') NOT IN ${falsy_json} AS has_times
FROM ${section_nodes} s, json_each(s.section, '$.regularHours') b
WHERE json_type(s.section, '$.regularHours') = 'ARRAY'
