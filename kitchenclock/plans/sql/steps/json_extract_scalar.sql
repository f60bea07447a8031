SELECT fetch_id, start_time, end_time FROM ${delivery_rules}
