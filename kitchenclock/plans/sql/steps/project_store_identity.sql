SELECT feed, fetch_id, slug, vb_name AS virtual_restaurant_name FROM ${feed_rows}
