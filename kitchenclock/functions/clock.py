"""Weekday and local time-of-day expressions. Opening hours recur weekly and have no date or time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenclock.functions.evaluation import takes_names
from kitchenclock.functions.payload import scalar_text

# Ordered to match the menu feed's day flags.
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

# Hour 0-23, colon, minute 0-59, each with one or two ASCII digits.
VALID_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
TIME_STRING_LENGTH = len("HH:MM")


@takes_names
def weekday_name(index: Column) -> Column:
    """Map indexes 0 to 6 to 'monday' to 'sunday'. Any other value returns null."""
    return F.get(F.lit(list(WEEKDAYS)), index)


def weekday_index(day_name: Column) -> Column:
    """Map 'monday' to 'sunday' (exact match) to indexes 0 to 6. Any other value returns null."""
    index_by_name = F.map_from_arrays(
        F.lit(list(WEEKDAYS)), F.sequence(F.lit(0), F.lit(6))
    )
    return F.try_element_at(index_by_name, day_name)


def truncate_time(time_str: Column) -> Column:
    """Truncate to five characters without trimming or padding: '09:00:59' becomes '09:00', '9:30:00' becomes '9:30:'."""
    return F.substring(time_str, 1, TIME_STRING_LENGTH)


@takes_names
def clock_columns(opening: Column, closing: Column) -> list[Column]:
    """Build the open_time and close_time columns from two raw JSON times, each truncated to five characters."""
    return [
        truncate_time(scalar_text(opening)).alias("open_time"),
        truncate_time(scalar_text(closing)).alias("close_time"),
    ]


def is_valid_time(clock: Column) -> Column:
    return clock.rlike(VALID_TIME_PATTERN)


@takes_names
def parse_clock(clock: Column) -> Column:
    """Parse a time string into minutes since midnight, or null if it is invalid."""
    hour = F.substring_index(clock, ":", 1).try_cast("int")
    minute = F.substring_index(clock, ":", -1).try_cast("int")
    return F.when(is_valid_time(clock), hour * 60 + minute)


def format_time(minutes: Column) -> Column:
    """Format minutes since midnight as zero-padded 'HH:MM'."""
    return F.concat_ws(
        ":",
        *(
            F.lpad(part.cast("string"), 2, "0")
            for part in (F.floor(minutes / 60), minutes % 60)
        )
    )


@takes_names
def clock_diff_minutes(clock: Column, other: Column) -> Column:
    """Return ``clock - other`` in minutes, without wrapping at midnight: '23:59' minus '00:00' is 1439."""
    return parse_clock(clock) - parse_clock(other)


@takes_names
def clock_gap_minutes(clock: Column, other: Column) -> Column:
    """Return the absolute value of ``clock_diff_minutes``."""
    return F.abs(clock_diff_minutes(clock, other))


def wrap_at_midnight(diff_minutes: Column) -> Column:
    """Normalize a time difference to the shortest signed offset modulo 24 hours, from -719 to 720 minutes."""
    half_day = MINUTES_PER_DAY // 2
    return half_day - F.pmod(half_day - diff_minutes, MINUTES_PER_DAY)
