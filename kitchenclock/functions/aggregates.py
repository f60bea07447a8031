"""Aggregate expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(col_name))), F.lit(0))


def latest_fetch_struct(
    *payload_cols: str | Column, where: Column | None = None
) -> Column:
    """Return the latest fetch as a struct (fetched_at, fetch_id, *payload_cols), or null if no row matches.

    Fetches are ordered by (fetched_at, fetch_id). Map-side partial aggregation means each task shuffles one row per
    listing, regardless of how often the listing was fetched.
    """
    fetch = F.struct("fetched_at", "fetch_id", *payload_cols)
    sort_key = F.struct("fetched_at", "fetch_id")
    return F.max_by(fetch, sort_key if where is None else F.when(where, sort_key))
