"""Interval sets over the minutes of the week, numbered 0 (Monday 00:00) to 10079.

A set of open minutes is stored as its *edges*: the strictly increasing array [start, end, start, end, ...] of its merged
half-open intervals. Schedules that cover the same minutes have the same edges, however their windows are split.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenclock.functions.clock import MINUTES_PER_DAY, MINUTES_PER_WEEK
from kitchenclock.functions.evaluation import takes_names
from kitchenclock.functions.schedule import (
    close_minute,
    schedule_or_empty,
    opening_minute_of_week,
)


def window_duration_minutes(window: Column) -> Column:
    """Return the duration, from 1 to 1440 minutes. A closing time at or before the opening time falls on the next day."""
    return (
        F.pmod(
            close_minute(window) - opening_minute_of_week(window) - 1, MINUTES_PER_DAY
        )
        + 1
    )


@takes_names
def window_end(window: Column) -> Column:
    """Return the window's exclusive end minute, which exceeds 10080 if it extends from Sunday into Monday."""
    return opening_minute_of_week(window) + window_duration_minutes(window)


@takes_names
def open_edges(schedule: Column) -> Column:
    """Merge a schedule's windows into interval edges. Overnight Sunday windows wrap around to Monday."""

    def merge_window(edges: Column, window: Column) -> Column:
        start = opening_minute_of_week(window)
        end = F.least(window_end(window), F.lit(MINUTES_PER_WEEK))
        last_end = F.try_element_at(edges, F.lit(-1))
        merged_edges = F.concat(
            F.slice(edges, 1, F.size(edges) - 1), F.array(F.greatest(last_end, end))
        )
        return F.when(last_end >= start, merged_edges).otherwise(
            F.concat(edges, F.array(start, end))
        )

    overflow_minutes = F.array_max(F.transform(schedule, window_end)) - MINUTES_PER_WEEK
    return F.aggregate(
        schedule,
        schedule_or_empty(
            F.when(overflow_minutes > 0, F.array(F.lit(0), overflow_minutes))
        ),
        merge_window,
    )


@takes_names
def either_edges(schedule: Column, other: Column) -> Column:
    """Return the edges of the union of two schedules, treating a null schedule as empty."""
    return open_edges(
        F.sort_array(
            F.array_union(schedule_or_empty(schedule), schedule_or_empty(other))
        )
    )


def symmetric_difference_edges(edges: Column, other: Column) -> Column:
    """Return the edges of the symmetric difference of two sets, which are the edges found in exactly one of them."""
    return F.sort_array(
        F.concat(F.array_except(edges, other), F.array_except(other, edges))
    )


@takes_names
def as_spans(edges: Column) -> Column:
    """Convert edges to an array of (start_minute, end_minute) intervals."""
    starts = F.filter(edges, lambda _, index: index % 2 == 0)
    ends = F.filter(edges, lambda _, index: index % 2 == 1)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start_minute"), end.alias("end_minute")
        ),
    )


def edge_sign(index: Column) -> Column:
    """Return 1 if the edge at this array index starts an interval, or -1 if it ends one."""
    return 1 - 2 * (index % 2)


@takes_names
def total_minutes(edges: Column) -> Column:
    """Return the number of minutes in the set, computed as the alternating sum of its edges."""
    return F.aggregate(edges, F.lit(0), lambda acc, edge: edge - acc)


def count_minutes_in_range(edges: Column, start: Column, end: Column) -> Column:
    """Count the minutes of the set that fall in [start, end); 0 if the range is empty."""
    return F.aggregate(
        edges, F.lit(0), lambda acc, edge: F.greatest(start, F.least(edge, end)) - acc
    )


def covers_minute(schedule: Column, minute: Column) -> Column:
    """Check whether any window in the schedule covers the given minute of the week; null if the schedule is null."""
    return F.exists(
        schedule,
        lambda window: F.pmod(minute - opening_minute_of_week(window), MINUTES_PER_WEEK)
        < window_duration_minutes(window),
    )


def hourly_profile(edges: Column) -> Column:
    """Return a 168-element array with the fraction of each hour of the week that the set covers."""
    hour_starts = F.sequence(F.lit(0), F.lit(MINUTES_PER_WEEK - 60), F.lit(60))
    return F.transform(
        hour_starts, lambda start: count_minutes_in_range(edges, start, start + 60) / 60
    )
