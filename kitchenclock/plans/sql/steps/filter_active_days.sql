SELECT fetch_id, flag_no FROM ${active_flags}
