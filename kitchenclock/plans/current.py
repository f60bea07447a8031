"""Queries for cleaned and current hours, and window-level comparisons between platforms."""

from pyspark.sql import DataFrame, SparkSession

from kitchenclock.operators import current, shifts
from kitchenclock.operators.fetches import join_current_schedules
from kitchenclock.sources.inputs import read_feed, read_feeds


def clean_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds' deduplicated windows with valid times, covering every weekday."""
    return current.clean_hours(*read_feeds(spark, data_dir))


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable response per listing and platform."""
    return current.latest_responses(*read_feeds(spark, data_dir))


def menu_window_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source menu, section and block of each current menu window."""
    return current.menu_window_sources(read_feed(spark, data_dir, "menu"))


def weekly_schedule_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current weekly schedule as one human-readable row per listing and platform."""
    return current.weekly_schedule_grid(*read_feeds(spark, data_dir))


def catalog_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each rule catalog agrees with the menu hours."""
    return current.catalog_agreement(*read_feeds(spark, data_dir))


def brand_standard_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each kitchen deviates from its brand's most common schedule."""
    return current.brand_standard_hours(*read_feeds(spark, data_dir))


def paired_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current hours shift by shift, wrapping at midnight and reporting which side is missing."""
    return shifts.paired_shifts(join_current_schedules(*read_feeds(spark, data_dir)))


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify current time mismatches by likely cause, such as swapped AM and PM or a wrong time zone."""
    return shifts.mismatch_causes(join_current_schedules(*read_feeds(spark, data_dir)))


def nearest_window_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current window to the nearest window on the other platform."""
    return shifts.nearest_windows(join_current_schedules(*read_feeds(spark, data_dir)))


def hours_fix_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edits needed to make the rule platform's current hours match the menu platform's."""
    return shifts.hours_fix_list(join_current_schedules(*read_feeds(spark, data_dir)))
