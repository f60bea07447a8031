SELECT fetch_id, days[1] AS day FROM ${delivery_rules}
