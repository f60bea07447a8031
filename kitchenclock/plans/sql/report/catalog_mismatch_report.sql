-- The main report with the pickup catalog in the place of the delivery catalog, and a tolerance of 15 minutes.
WITH pickup AS (
    SELECT fetch_id, b_name, vb_name,
        to_json({
            'availability_by_catalog': {'STANDARD_DELIVERY': (doc -> '$.availability_by_catalog.PICKUP')}
        })::VARCHAR AS response
    FROM ${feed_rows} WHERE feed = 'rule'
)
SELECT * EXCLUDE (open_diff, close_diff) REPLACE (
    CASE
        WHEN is_out_of_range IN ('In Range', 'Unknown') THEN is_out_of_range
        WHEN abs(open_diff) <= 15 AND abs(close_diff) <= 15 THEN 'Out of Range with 15 mins difference'
        ELSE 'Out of Range' END AS is_out_of_range)
FROM (WITH rule_feed AS (SELECT * FROM pickup) SELECT * FROM ${labelled_windows})
ORDER BY virtual_restaurant_name NULLS FIRST, day NULLS FIRST
