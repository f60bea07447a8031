SELECT *, count(*) AS copies FROM ${reconcile_hours} GROUP BY ALL
ORDER BY virtual_restaurant_name NULLS FIRST, day NULLS FIRST
