"""Expand weekly hours into UTC periods that can be joined to orders, outages and other timestamped records.

Timestamps are handled as microseconds since the Unix epoch, so results do not depend on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions import spans
from kitchenclock.functions.clock import MINUTES_PER_WEEK
from kitchenclock.functions.evaluation import with_column_evaluated_once
from kitchenclock.operators.fetches import FEED_LISTING_KEY, LISTING_KEY
from kitchenclock.operators.history import FETCH_ORDER
from kitchenclock.operators.open_time import get_kitchen_time_zones
from kitchenclock.operators.timeline import Running, Timeline

SECOND = 1_000_000
MINUTE = 60 * SECOND
DAY = 24 * 60 * MINUTE
WEEK = 7 * DAY
FIRST_MONDAY = 4 * DAY

# Sorting is fastest when the leading key has high cardinality.
LISTING_FEED_KEY = (*LISTING_KEY, "feed")


def opening_calendar(
    schedules: DataFrame, kitchens: DataFrame, metros: DataFrame, until: datetime
) -> DataFrame:
    """Return the maximal periods [opens_at, closes_at) before ``until`` in which a feed showed a listing as open.

    Each ``extract_feed_schedules`` row is valid until the next, and is interpreted in the local time of the kitchen's
    metro area: minutes skipped by daylight saving never occur, and repeated ones count twice. Periods continue across
    midnight, week boundaries and schedule changes. A listing is closed before its first fetch, and is excluded if its
    time zone is unknown.

    Only fetches are sorted, split into segments at UTC offset transitions. Each segment is annotated with whether the
    listing was open just before it and when it is next closed after it, then exploded into the periods that start
    within it. Periods are therefore never held in memory, regardless of the calendar's length.
    """
    if until.tzinfo is None:
        raise ValueError("the calendar's end needs a time zone")
    end = F.unix_micros(F.lit(until))
    fetches = schedules.distinct().join(
        get_kitchen_time_zones(kitchens, metros), "slug"
    )
    segments = (
        Timeline.of(fetches)
        .scan(
            LISTING_FEED_KEY,
            FETCH_ORDER,
            replaced_at=Running("min", F.col("fetched_at"), "after"),
        )
        .transform(lambda df: _with_open_bounds(_split_by_utc_offset(df, end)))
        .scan(
            LISTING_FEED_KEY,
            ["start"],
            next_closed=Running("min", F.col("first_closed"), "after"),
            was_open_until=Running("max", F.col("open_until"), "before"),
        )
    )
    return _build_open_periods(segments.rows(), end)


def _split_by_utc_offset(fetches: DataFrame, end: Column) -> DataFrame:
    """Split each fetch's validity period into segments [start, stop) with a constant UTC offset.

    A listing's segments are contiguous. ``week_start`` is Monday 00:00 at the segment's UTC offset.
    """
    validity_columns = {
        "valid_from": F.unix_micros("fetched_at"),
        "valid_to": F.least(F.unix_micros("replaced_at"), end),
    }
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    start = F.col("start")
    effective_fetches = fetches.withColumns(validity_columns).where(
        valid_from < valid_to
    )
    effective_fetches = with_column_evaluated_once(
        effective_fetches, "edges", spans.open_edges("schedule")
    )
    effective_fetches = with_column_evaluated_once(
        effective_fetches, "changes", _find_offset_transitions(valid_from, valid_to)
    )
    starts = F.array_prepend("changes", valid_from)
    stops = F.array_append("changes", valid_to)
    return effective_fetches.select(
        "*", F.inline(F.arrays_zip(starts, stops)).alias("start", "stop")
    ).select(
        "slice",
        *FEED_LISTING_KEY,
        "start",
        "stop",
        (start - F.pmod(start + _utc_offset(start) - FIRST_MONDAY, WEEK)).alias(
            "week_start"
        ),
        _merge_week_wraparound(F.col("edges")).alias("edges"),
    )


def _merge_week_wraparound(edges: Column) -> Column:
    """Merge the span that ends the week with the one that starts it, so that no two spans are adjacent."""
    wraps_around = (
        (F.size(edges) > 2)
        & (F.array_min(edges) == 0)
        & (F.array_max(edges) == MINUTES_PER_WEEK)
    )
    merged_edges = F.array_append(
        F.slice(edges, 3, F.size(edges) - 3), F.get(edges, 1) + MINUTES_PER_WEEK
    )
    return F.when(wraps_around, merged_edges).otherwise(edges)


def _has_closed_minutes() -> Column:
    """Check whether a segment's schedule is closed for any minute of the week."""
    return F.col("edges") != F.lit([0, MINUTES_PER_WEEK])


def _with_open_bounds(segments: DataFrame) -> DataFrame:
    """Add each segment's ``first_closed`` time, if any, and its stop as ``open_until`` if it ends while open."""

    def remaining_open_time(instant: Column) -> Column:
        def remaining_in_span(span: Column) -> Column:
            opens, closes = (
                span[edge].cast("long") * MINUTE
                for edge in ("start_minute", "end_minute")
            )
            return closes - opens - F.pmod(instant - F.col("week_start") - opens, WEEK)

        return F.greatest(
            F.array_max(F.transform("spans", remaining_in_span)), F.lit(0)
        )

    start = F.col("start")
    stop = F.col("stop")
    closed_at = F.col("closed_at")
    with_spans = with_column_evaluated_once(segments, "spans", spans.as_spans("edges"))
    return with_column_evaluated_once(
        with_spans, "closed_at", start + remaining_open_time(start)
    ).select(
        *segments.columns,
        F.when(_has_closed_minutes() & (closed_at < stop), closed_at).alias(
            "first_closed"
        ),
        F.when(remaining_open_time(stop - 1) > 0, stop).alias("open_until"),
    )


def _build_open_periods(segments: DataFrame, end: Column) -> DataFrame:
    """Return the periods that start in each segment, extending any that reach its stop to the next closing time."""
    start = F.col("start")
    stop = F.col("stop")
    monday = F.col("monday")
    opens = F.greatest(start, monday + F.col("start_minute").cast("long") * MINUTE)
    span_end = monday + F.col("end_minute").cast("long") * MINUTE
    is_period_start = F.when(
        opens == start, ~start.eqNullSafe(F.col("was_open_until"))
    ).otherwise(_has_closed_minutes())
    closes = F.when(_has_closed_minutes() & (span_end < stop), span_end).otherwise(
        F.coalesce("next_closed", end)
    )
    return (
        with_column_evaluated_once(segments, "spans", spans.as_spans("edges"))
        .withColumn(
            "monday",
            F.explode(F.sequence(F.col("week_start") - WEEK, stop - 1, F.lit(WEEK))),
        )
        .select("*", F.inline("spans"))
        .where((opens < F.least(span_end, stop)) & is_period_start)
        .select(
            *FEED_LISTING_KEY,
            F.timestamp_micros(opens).alias("opens_at"),
            F.timestamp_micros(closes).alias("closes_at"),
        )
    )


def _utc_offset(instant: Column) -> Column:
    return (
        F.unix_micros(
            F.from_utc_timestamp(F.timestamp_micros(instant), F.col("time_zone"))
        )
        - instant
    )


def _find_offset_transitions(start: Column, stop: Column) -> Column:
    """Return the UTC offset transitions strictly between ``start`` and ``stop``, at most one per UTC day."""
    midnights = F.sequence(start - F.pmod(start, DAY), stop - 1, F.lit(DAY))
    transition_days = F.filter(
        midnights, lambda midnight: _utc_offset(midnight) != _utc_offset(midnight + DAY)
    )
    return F.filter(
        F.transform(transition_days, _bisect_offset_transition),
        lambda instant: (start < instant) & (instant < stop),
    )


def _bisect_offset_transition(midnight: Column) -> Column:
    """Binary search for the second at which the UTC offset changes, in a UTC day that ends on a different offset."""
    initial_offset = _utc_offset(midnight)
    day_end = midnight + DAY
    exponents = reversed(range((DAY // SECOND).bit_length()))
    steps = F.lit([SECOND << exponent for exponent in exponents])

    def advance(lower_bound: Column, step: Column) -> Column:
        candidate = F.least(lower_bound + step, day_end)
        return F.when(_utc_offset(candidate) == initial_offset, candidate).otherwise(
            lower_bound
        )

    return F.aggregate(steps, midnight, advance) + SECOND
