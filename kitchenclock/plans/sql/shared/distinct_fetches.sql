SELECT DISTINCT feed, fetch_id, slug, brand, vb_name, fetched_at, loaded_at, usable,
    make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date
FROM ${feed_rows}
