"""Streaming jobs run by replaying the stored feeds in several batches, with a restart after each batch."""

from pyspark.sql import DataFrame, SparkSession

from kitchenclock.sources.inputs import read_feed, read_feeds
from kitchenclock.sources.storage import resolve_output_dir
from kitchenclock.streaming.comparison import (
    FetchPairStream,
    ListingStatusStream,
    MismatchCountStream,
)
from kitchenclock.streaming.health import FailureBurstStream, HourlyHealthStream
from kitchenclock.streaming.hours import FeedHoursStream, RuleCheckStream
from kitchenclock.streaming.replay import replay_feeds


def stream_feed_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the windows of each incoming fetch to a table exactly once."""
    return replay_feeds(
        FeedHoursStream(spark, resolve_output_dir(spark, output)),
        read_feeds(spark, data_dir),
    )


def stream_rule_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check each incoming rule response against the stored current menu hours and emit alerts."""
    job = RuleCheckStream(spark, resolve_output_dir(spark, output))
    job.store_menu_hours(read_feed(spark, data_dir, "menu"))
    return replay_feeds(job, read_feeds(spark, data_dir))


def stream_mismatch_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the report's label counts per listing."""
    return replay_feeds(
        MismatchCountStream(spark, resolve_output_dir(spark, output)),
        read_feeds(spark, data_dir),
    )


def stream_listing_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a status table showing whether each listing's latest hours match across platforms."""
    return replay_feeds(
        ListingStatusStream(spark, resolve_output_dir(spark, output)),
        read_feeds(spark, data_dir),
    )


def stream_fetch_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join and compare the two platforms' responses for a listing when they are within an hour of each other."""
    return replay_feeds(
        FetchPairStream(spark, resolve_output_dir(spark, output)),
        read_feeds(spark, data_dir),
    )


def stream_hourly_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the hourly fetch failure rate per platform."""
    return replay_feeds(
        HourlyHealthStream(spark, resolve_output_dir(spark, output)),
        read_feeds(spark, data_dir),
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track bursts of failed fetches per listing."""
    return replay_feeds(
        FailureBurstStream(spark, resolve_output_dir(spark, output)),
        read_feeds(spark, data_dir),
    )
