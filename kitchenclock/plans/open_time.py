"""Minute-level queries on when listings are open for orders."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kitchenclock.operators import accuracy, calendar, open_time
from kitchenclock.operators.fetches import (
    join_current_schedules,
    get_current_schedules,
    extract_feed_schedules,
)
from kitchenclock.sources.inputs import read_feeds, read_table

# In North America, the first falls on the night daylight saving time starts and the second on a Friday evening.
DEFAULT_INSTANTS = (
    datetime(2024, 3, 10, 7, 30, tzinfo=UTC),
    datetime(2024, 3, 30, 2, 0, tzinfo=UTC),
)

DEFAULT_CALENDAR_END = datetime(2024, 4, 8, tzinfo=UTC)


def _load_current_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_current_schedules(*read_feeds(spark, data_dir))


def _read_location_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "kitchens"), read_table(
        spark, data_dir, "metros"
    )


def weekly_open_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each current schedule into contiguous weekly open intervals."""
    return open_time.weekly_open_spans(
        get_current_schedules(*read_feeds(spark, data_dir))
    )


def open_minutes_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the two platforms' weekly open time for each listing."""
    return open_time.open_minutes_overlap(_load_current_pairs(spark, data_dir))


def disagreement_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekly intervals in which a listing is open on only one platform."""
    return open_time.disagreement_spans(_load_current_pairs(spark, data_dir))


def containment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each current rule window is contained in the menu platform's hours."""
    return open_time.containment_check(_load_current_pairs(spark, data_dir))


def overlapping_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current windows that overlap another window of the same listing and platform."""
    return open_time.overlapping_windows(
        get_current_schedules(*read_feeds(spark, data_dir))
    )


def worst_listings_per_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten listings per metro area by minutes open on only one platform."""
    return open_time.worst_listings_per_metro(
        _load_current_pairs(spark, data_dir), *_read_location_tables(spark, data_dir)
    )


def open_listings_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings open on each platform at every half hour of the week, per metro area."""
    return open_time.open_listings_by_slot(
        _load_current_pairs(spark, data_dir), *_read_location_tables(spark, data_dir)
    )


def open_at_instant(
    spark: SparkSession, data_dir: str, instants: Sequence[datetime] = DEFAULT_INSTANTS
) -> DataFrame:
    """Check whether each listing was open on each platform at the given instants, using point-in-time hours."""
    schedules = extract_feed_schedules(*read_feeds(spark, data_dir))
    return open_time.open_at_instants(
        schedules, *_read_location_tables(spark, data_dir), instants
    )


def kitchen_peak_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each kitchen's required weekly staffing time and peak number of concurrently open brands."""
    return open_time.kitchen_peak_brands(_load_current_pairs(spark, data_dir))


def opening_calendar(
    spark: SparkSession, data_dir: str, until: datetime = DEFAULT_CALENDAR_END
) -> DataFrame:
    """Expand the weekly schedule history into dated open intervals in UTC, for joining with orders or outages."""
    return calendar.opening_calendar(
        extract_feed_schedules(*read_feeds(spark, data_dir)),
        *_read_location_tables(spark, data_dir),
        until
    )


def published_hours_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each fetch deviates, in weekly minutes, from the kitchen's confirmed hours at that time."""
    schedules = extract_feed_schedules(*read_feeds(spark, data_dir))
    return accuracy.published_hours_accuracy(
        schedules, read_table(spark, data_dir, "confirmed_hours")
    )
