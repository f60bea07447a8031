"""Queries that track changes in hours and cross-platform agreement over time."""

from pyspark.sql import DataFrame, SparkSession

from kitchenclock.operators import history
from kitchenclock.sources.inputs import read_feeds


def hours_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every window added or removed between consecutive responses."""
    return history.hours_change_log(*read_feeds(spark, data_dir))


def as_of_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each response with the other platform's hours as of its fetch time."""
    return history.as_of_comparison(*read_feeds(spark, data_dir))


def mismatch_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each listing's hours diverged, which platform changed, and when the mismatch was resolved."""
    return history.mismatch_episodes(*read_feeds(spark, data_dir))


def daily_agreement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings with the same hours on both platforms, per day."""
    return history.daily_agreement_trend(*read_feeds(spark, data_dir))


def change_propagation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long a change of hours on one platform takes to appear on the other."""
    return history.change_propagation_lag(*read_feeds(spark, data_dir))


def flapping_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose hours change and then quickly revert."""
    return history.flapping_listings(*read_feeds(spark, data_dir))
