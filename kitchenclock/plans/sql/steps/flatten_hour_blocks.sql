SELECT fetch_id, start_time, end_time, flags FROM ${block_nodes}
