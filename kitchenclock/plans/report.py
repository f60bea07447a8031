"""The main report, its variants and its summaries."""

from pyspark.sql import DataFrame, SparkSession

from kitchenclock.operators import report, summaries, windows
from kitchenclock.sources.inputs import preview, read_feed, read_feeds, read_table


def _build_counted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.counted_report(*read_feeds(spark, data_dir))


def hours_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each pair of platform windows per store and weekday, and register a SQL view with this function's name."""
    return report.register_report(
        report.hours_mismatch_report(*read_feeds(spark, data_dir))
    )


def latest_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report from the latest usable response per listing and platform."""
    return report.latest_mismatch_report(*read_feeds(spark, data_dir))


def catalog_mismatch_report(
    spark: SparkSession,
    data_dir: str,
    catalog: str = "PICKUP",
    tolerance_minutes: int = 15,
) -> DataFrame:
    """The main report for another catalog and tolerance: pickup hours within 15 minutes, unless told otherwise."""
    feeds = read_feeds(spark, data_dir)
    return report.hours_mismatch_report(
        *feeds, catalog=catalog, tolerance_minutes=tolerance_minutes
    )


def rule_feed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one opening window per delivery rule in the rule feed."""
    return windows.rule_feed_hours(read_feed(spark, data_dir, "rule"))


def menu_feed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one opening window per hour block and active weekday in the menu feed."""
    return windows.menu_feed_hours(read_feed(spark, data_dir, "menu"))


def rule_hours_all_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule feed's windows for all catalogs and all weekdays of each rule."""
    return windows.rule_hours_all_catalogs(read_feed(spark, data_dir, "rule"))


def regular_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL function regular_hours and apply it to every menu response."""
    return windows.apply_regular_hours(read_feed(spark, data_dir, "menu"))


def preview_rule_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1000 raw rows from the rule feed."""
    return preview(read_feed(spark, data_dir, "rule"))


def preview_menu_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1000 raw rows from the menu feed."""
    return preview(read_feed(spark, data_dir, "menu"))


def clock_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the signed differences in opening and closing times, in minutes."""
    return summaries.clock_gaps(_build_counted_report(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the time gaps between platforms, per weekday."""
    return summaries.gap_quantiles(_build_counted_report(spark, data_dir))


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how labels change with different tolerances and with midnight wraparound."""
    return summaries.tolerance_sweep(_build_counted_report(spark, data_dir))


def label_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels by metro area and weekday, with subtotals and a grand total."""
    return summaries.label_rollup(
        _build_counted_report(spark, data_dir), read_table(spark, data_dir, "kitchens")
    )


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by the number of kitchens with mismatched hours."""
    return summaries.brand_scorecard(_build_counted_report(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample 200 distinct report rows per label for manual review."""
    return summaries.audit_sample(_build_counted_report(spark, data_dir), seed=seed)
