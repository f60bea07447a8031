SELECT fetch_id, b_name, vb_name, day, open_time, close_time FROM ${feed_windows} WHERE feed = 'menu'
