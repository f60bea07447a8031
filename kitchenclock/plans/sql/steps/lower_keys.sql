SELECT feed, vb_name, brand, day, count(*) AS windows FROM ${feed_windows} GROUP BY ALL
