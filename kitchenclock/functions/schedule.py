"""Compact encoding of weekly schedules.

A window is *valid* if it has a recognized weekday and valid opening and closing times. Each valid window is packed into
one integer that sorts by day, opening minute and closing minute. A *schedule* is the sorted array of a response's
distinct valid windows, so it takes only a few dozen bytes in a shuffle and can be compared by array equality.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenclock.functions.clock import (
    MINUTES_PER_DAY,
    parse_clock,
    truncate_time,
    weekday_name,
)
from kitchenclock.functions.evaluation import takes_names
from kitchenclock.functions.payload import flatten_non_null

CODES_PER_DAY = MINUTES_PER_DAY * MINUTES_PER_DAY


def build_schedule(
    open_times: Column, close_times: Column, day_indexes: Column
) -> Column:
    """Build a schedule from parallel arrays of raw JSON opening times, closing times and weekday index arrays."""

    def parse_times(times: Column) -> Column:
        return F.transform(
            F.transform(times, lambda time: truncate_time(time.try_cast("string"))),
            parse_clock,
        )

    def expand_by_day(packed: Column, indexes: Column) -> Column:
        return F.transform(indexes, lambda index: index * CODES_PER_DAY + packed)

    packed_times = F.zip_with(
        parse_times(open_times),
        parse_times(close_times),
        lambda start, end: start * MINUTES_PER_DAY + end,
    )
    windows = F.array_compact(
        flatten_non_null(F.zip_with(packed_times, day_indexes, expand_by_day))
    )
    return schedule_or_empty(F.sort_array(F.array_distinct(windows)))


def schedule_or_empty(schedule: Column) -> Column:
    """Replace a null schedule with an empty array."""
    return F.coalesce(schedule, F.array().cast("array<int>"))


def day_index(window: Column) -> Column:
    return (window / CODES_PER_DAY).cast("int")


def opening_minute_of_week(window: Column) -> Column:
    """Return the minute of the week at which the window opens, where 0 is Monday 00:00."""
    return (window / MINUTES_PER_DAY).cast("int")


@takes_names
def open_minute(window: Column) -> Column:
    return opening_minute_of_week(window) % MINUTES_PER_DAY


@takes_names
def close_minute(window: Column) -> Column:
    return window % MINUTES_PER_DAY


@takes_names
def unpack_window(window: Column) -> list[Column]:
    """Decode a packed window into day, open_min and close_min columns."""
    return [
        weekday_name(day_index(window)).alias("day"),
        open_minute(window).alias("open_min"),
        close_minute(window).alias("close_min"),
    ]


def windows_on_day(schedule: Column, day: Column | int) -> Column:
    """Filter a schedule to the windows that open on the given weekday index."""
    return F.filter(schedule, lambda window: day_index(window) == day)


def count_missing_windows(schedule: Column, other: Column) -> Column:
    """Count the windows in ``schedule`` that are missing from ``other``; null if either schedule is null."""
    return F.array_size(F.array_except(schedule, other)).cast("bigint")


def has_window_within_tolerance(
    schedule: Column, window: Column, tolerance_minutes: int
) -> Column:
    """Check whether the schedule has a same-day window with both times within the tolerance (no midnight wraparound)."""
    return F.exists(
        schedule,
        lambda candidate: (day_index(candidate) == day_index(window))
        & (F.abs(open_minute(candidate) - open_minute(window)) <= tolerance_minutes)
        & (F.abs(close_minute(candidate) - close_minute(window)) <= tolerance_minutes),
    )


def agreement_status(rule_schedule: Column, menu_schedule: Column) -> Column:
    """Return 'agree', 'differ', 'rule_only' or 'menu_only' for a listing with a schedule in at least one feed."""
    return (
        F.when(menu_schedule.isNull(), "rule_only")
        .when(rule_schedule.isNull(), "menu_only")
        .when(rule_schedule == menu_schedule, "agree")
        .otherwise("differ")
    )
