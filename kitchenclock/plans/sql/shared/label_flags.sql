-- Each report row as a 1 under its label and 0 under the others.
SELECT rule_slug AS slug, lower(virtual_restaurant_name) AS brand, day,
    (is_out_of_range = 'In Range')::INT AS in_range_rows,
    (is_out_of_range LIKE '%mins%')::INT AS near_rows,
    (is_out_of_range = 'Out of Range')::INT AS out_of_range_rows,
    (is_out_of_range = 'Unknown')::INT AS unknown_rows
FROM ${labelled_windows}
