"""Choosing feed rows by when they were loaded, with conditions that reach the scan."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.operators.windows import union_feeds
from kitchenclock.sources.inputs import Feeds

EPOCH = datetime.fromtimestamp(0, UTC)


def get_load_times(feeds: Feeds) -> DataFrame:
    """feed and loaded_at of every row, which can be read without touching a response."""
    return union_feeds(*(rows.select("loaded_at") for rows in feeds))


def loaded_between(start: datetime | None, end: datetime | None) -> Column:
    """Whether a row was loaded from the start on and before the end. None leaves that side open."""
    is_late_enough = (
        F.lit(True) if start is None else F.col("loaded_at") >= F.lit(start)
    )
    return (
        is_late_enough
        if end is None
        else is_late_enough & (F.col("loaded_at") < F.lit(end))
    )


def loaded_in_periods(periods: Iterable[int], length: timedelta) -> Column:
    """Whether a row was loaded in one of the periods, as numbered by ``period_number``. Each run becomes one range."""
    periods = sorted(set(periods))
    if not periods:
        return F.lit(False)
    if periods[-1] - periods[0] < len(periods):
        return loaded_between(
            EPOCH + periods[0] * length, EPOCH + (periods[-1] + 1) * length
        )
    gaps = [
        place
        for place in range(1, len(periods))
        if periods[place] - periods[place - 1] > 1
    ]
    middle = gaps[len(gaps) // 2]
    return loaded_in_periods(periods[:middle], length) | loaded_in_periods(
        periods[middle:], length
    )
