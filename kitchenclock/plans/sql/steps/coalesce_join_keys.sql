SELECT rule_slug, virtual_restaurant_name, menu_slug, day, count(*) AS report_rows FROM ${labelled_windows} GROUP BY ALL
