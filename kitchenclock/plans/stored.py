"""End-to-end runs of the jobs that write tables. Several simulate a restart or rerun, which must be idempotent."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kitchenclock.jobs.backfill import HoursArchive
from kitchenclock.jobs.current_hours import CurrentHours
from kitchenclock.jobs.export import MismatchExport
from kitchenclock.jobs.file_report import build_report_from_files
from kitchenclock.jobs.ingest import LineIngest
from kitchenclock.jobs.publish import PublishedReport
from kitchenclock.jobs.refresh import IncrementalReport
from kitchenclock.jobs.schedule_history import ScheduleHistory
from kitchenclock.jobs.sketches import DailySketches
from kitchenclock.operators.report import counted_report
from kitchenclock.sources.inputs import read_feeds, read_table
from kitchenclock.sources.lines import write_export_files
from kitchenclock.sources.storage import resolve_output_dir, create_scratch_dir

DEFAULT_INCREMENT_START = datetime(2024, 3, 29, tzinfo=UTC)


def publish_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report in stages, simulating a stop, a restart and a full rerun, and return a table summary."""
    feeds = read_feeds(spark, data_dir)
    job = PublishedReport(spark, resolve_output_dir(spark, output))
    job.publish(*feeds, max_stages=1)
    job.publish(*feeds)
    job.publish(*feeds)
    return job.summary()


def report_from_json_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw feed lines as JSON Lines files and build the report from those files."""
    export_dir = f"{create_scratch_dir(spark, 'export')}/files"
    write_export_files(read_table(spark, data_dir, "feed_lines"), export_dir)
    return build_report_from_files(spark, export_dir, resolve_output_dir(spark, output))


def ingest_feed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw feed lines into per-feed tables and a quarantine table, and return each line's status."""
    job = LineIngest(spark, resolve_output_dir(spark, output))
    job.load(read_table(spark, data_dir, "feed_lines"))
    return job.statuses()


def current_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the table of current hours per platform and listing."""
    job = CurrentHours(spark, resolve_output_dir(spark, output))
    job.rebuild(*read_feeds(spark, data_dir))
    return job.read().drop("origin")


def upsert_current_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the current hours table, then upsert the raw feed lines twice to exercise idempotency."""
    lines_df = read_table(spark, data_dir, "feed_lines")
    job = CurrentHours(spark, resolve_output_dir(spark, output))
    job.rebuild(*read_feeds(spark, data_dir))
    job.merge_delivery(lines_df)
    job.merge_delivery(lines_df)
    return job.read()


def refresh_report_increment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    increment_start: datetime = DEFAULT_INCREMENT_START,
) -> DataFrame:
    """Build the report from rows loaded before ``increment_start``, refresh it with the rest, and return changed rows."""
    feeds = read_feeds(spark, data_dir)
    job = IncrementalReport(spark, resolve_output_dir(spark, output))
    job.refresh(*feeds, loaded_before=increment_start)
    return job.refresh(*feeds)


def backfill_hours_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the window archive in weekly batches, simulating a stop and a restart, and return its summary."""
    feeds = read_feeds(spark, data_dir)
    job = HoursArchive(spark, resolve_output_dir(spark, output))
    job.backfill(*feeds, max_batches=1)
    job.backfill(*feeds)
    return job.summary()


def export_mismatches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the report's mismatches as CSV files and read them back."""
    job = MismatchExport(spark, resolve_output_dir(spark, output))
    job.write(counted_report(*read_feeds(spark, data_dir)))
    return job.read()


def schedule_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild each listing's schedule history and return all versions with their validity periods."""
    job = ScheduleHistory(spark, resolve_output_dir(spark, output))
    job.rebuild(*read_feeds(spark, data_dir))
    return job.read().drop("hours")


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct listings and schedules per day, per week and overall."""
    job = DailySketches(spark, resolve_output_dir(spark, output))
    job.add(*read_feeds(spark, data_dir))
    return job.estimates()
