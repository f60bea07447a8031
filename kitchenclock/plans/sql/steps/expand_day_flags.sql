SELECT fetch_id, day, open_time, close_time FROM ${feed_windows} WHERE feed = 'menu'
