"""Structured Streaming jobs over the two feeds.

Responses can arrive days late, and duplicates even later, so no job sets a watermark: late rows are never dropped, and
results are independent of arrival order and batch boundaries. The trade-off is state that grows with the feeds. State
is therefore kept small per row and stored either in RocksDB or in partitioned tables, where each batch reads only the
dates or buckets it needs.
"""
