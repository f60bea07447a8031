WITH feed_rows AS ${feed_rows}, faults AS (
    SELECT feed, fetch_id,
        CASE
            WHEN response IS NOT NULL AND doc IS NULL THEN 'invalid_json'
            WHEN feed = 'menu' AND (response IS NULL OR json_type(doc) = 'NULL') THEN 'null_response' END AS fault
    FROM feed_rows
    UNION ALL
    SELECT 'menu', fetch_id,
        CASE
            WHEN json_type(menu) = 'NULL' THEN 'null_menu'
            WHEN json_type(menu, '$.sections') = 'VARCHAR' AND (menu ->> '$.sections') != '' THEN 'text_sections' END
    FROM ${menu_nodes}
    UNION ALL
    SELECT 'menu', fetch_id,
        CASE
            WHEN json_type(section) = 'NULL' THEN 'null_section'
            WHEN json_type(section, '$.regularHours') != 'ARRAY'
                AND (section -> '$.regularHours')::VARCHAR NOT IN ${falsy_json} THEN 'bad_hours' END
    FROM ${section_nodes}
    UNION ALL
    SELECT 'menu', fetch_id,
        CASE
            WHEN json_type(block) = 'NULL' THEN 'null_block'
            WHEN has_times AND flags IS NULL AND (block -> '$.daysBitArray')::VARCHAR NOT IN ${falsy_json}
                THEN 'bad_flags' END
    FROM ${block_nodes}
)
SELECT feed, fetch_id, fault, count(*) // min(copies) AS occurrences
FROM faults JOIN (SELECT feed, fetch_id, count(*) AS copies FROM feed_rows GROUP BY ALL) USING (feed, fetch_id)
WHERE fault IS NOT NULL
GROUP BY ALL
