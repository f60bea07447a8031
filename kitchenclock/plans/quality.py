"""Data quality queries for the feeds."""

from pyspark.sql import DataFrame, SparkSession

from kitchenclock.operators import quality, shapes, validation
from kitchenclock.operators.report import counted_report
from kitchenclock.sources.inputs import read_feeds


def strict_payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the malformed responses that fail the report in strict mode."""
    return validation.find_payload_errors(*read_feeds(spark, data_dir))


def strict_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invalid clock times that fail the report in strict mode."""
    return validation.find_invalid_clock_times(
        counted_report(*read_feeds(spark, data_dir))
    )


def one_sided_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report's unmatched windows, with the platform that is missing the day and the reason."""
    return quality.one_sided_days(*read_feeds(spark, data_dir))


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listing is open, closed, unparseable or missing on each platform."""
    return quality.listing_coverage(*read_feeds(spark, data_dir))


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, failed fetches, missing names and late-arriving data per feed and day."""
    return quality.feed_health_daily(*read_feeds(spark, data_dir))


def window_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extracted windows affected by each data quality issue."""
    return quality.window_quality_profile(*read_feeds(spark, data_dir))


def payload_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema drift by listing every JSON path and value type the platforms have sent, and when."""
    return shapes.payload_shape_drift(*read_feeds(spark, data_dir))


def report_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 listings that cause the most join fan-out in the report."""
    return quality.report_fanout(*read_feeds(spark, data_dir))


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose hours are stale."""
    return quality.stale_listings(*read_feeds(spark, data_dir))
