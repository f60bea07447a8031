SELECT fetch_id, upper(day[1]) || day[2:] AS day, start_time, end_time FROM ${active_flags}
