SELECT *, count(*) AS copies FROM ${reconcile_hours} WHERE is_out_of_range != 'In Range' GROUP BY ALL
