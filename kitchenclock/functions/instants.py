"""Timestamp arithmetic. Calendar periods use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period.total_seconds())


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        epoch_period_index(timestamp, timedelta(days=1)).cast("int")
    )


def utc_hour_start(timestamp: Column) -> Column:
    return F.timestamp_seconds(epoch_period_index(timestamp, timedelta(hours=1)) * 3600)


def week_start_date(date: Column) -> Column:
    return F.date_sub(date, F.weekday(date))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed fractional seconds. Unlike timestamp subtraction, this is unaffected by daylight saving."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def whole_seconds_between(start: Column, end: Column) -> Column:
    return F.floor(seconds_between(start, end))
