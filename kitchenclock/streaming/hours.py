"""Streaming jobs that extract and validate opening-hours windows as responses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions.labels import (
    DEFAULT_TOLERANCE_MINUTES,
    OUT_OF_RANGE,
    UNKNOWN,
    within_tolerance_label,
)
from kitchenclock.functions.schedule import (
    day_index,
    has_window_within_tolerance,
    schedule_or_empty,
    unpack_window,
    windows_on_day,
)
from kitchenclock.operators.fetches import (
    FETCH_KEY,
    LISTING_KEY,
    get_current_menu_schedules,
    extract_feed_windows,
    extract_rule_schedules,
)
from kitchenclock.operators.windows import NAME_COLUMNS
from kitchenclock.sources.inputs import Feeds
from kitchenclock.sources.versioned import VersionedTable
from kitchenclock.streaming.new_fetches import DeduplicatingFetchJob


class FeedHoursStream(DeduplicatingFetchJob):
    """Appends the windows of each fetch, as published, exactly once."""

    table_name = "feed_hours"
    schema = "feed string, fetch_id bigint, b_name string, vb_name string, day string, open_time string, close_time string"

    def stream(self, feeds: Feeds) -> DataFrame:
        return extract_feed_windows(*feeds, "fetch_id", "fetched_at")

    def result_for(self, new_df: DataFrame) -> DataFrame:
        return new_df.select(*FETCH_KEY, *NAME_COLUMNS, F.inline("windows"))


class RuleCheckStream(DeduplicatingFetchJob):
    """Appends an alert for each cleaned window of a new rule fetch that has no exact match in the stored menu hours.

    The label is 'Unknown' if the menu has no window on that day; otherwise it shows whether one is within tolerance.
    """

    table_name = "rule_alerts"
    schema = "fetch_id bigint, slug string, brand string, day string, open_min int, close_min int, label string"
    streamed_feeds = ("rule",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES,
    ):
        super().__init__(spark, folder)
        self.tolerance_minutes = tolerance_minutes
        menu_schema = "slug string, brand string, menu array<int>"
        self.menu_hours = VersionedTable(spark, f"{folder}/menu_schedules", menu_schema)

    def store_menu_hours(self, menu_feed: DataFrame) -> None:
        """Overwrite the stored menu schedules with the current ones. A running query sees them in its next batch."""
        self.menu_hours.replace(
            get_current_menu_schedules(menu_feed).withColumnRenamed("schedule", "menu")
        )

    def stream(self, feeds: Feeds) -> DataFrame:
        if not self.menu_hours.last_tag():
            raise FileNotFoundError(
                f"no menu hours have been stored at {self.menu_hours.path}"
            )
        return extract_rule_schedules(feeds.rule).withColumn("feed", F.lit("rule"))

    def result_for(self, new_df: DataFrame) -> DataFrame:
        window = F.col("window")
        menu_schedule = schedule_or_empty(F.col("menu"))
        label = (
            F.when(
                F.size(windows_on_day(menu_schedule, day_index(window))) == 0, UNKNOWN
            )
            .when(
                has_window_within_tolerance(
                    menu_schedule, window, self.tolerance_minutes
                ),
                within_tolerance_label(self.tolerance_minutes),
            )
            .otherwise(OUT_OF_RANGE)
        )
        # Joining inside foreachBatch makes this a batch join, so Spark can split a skewed listing across tasks.
        return (
            self.menu_hours.read()
            .join(new_df, list(LISTING_KEY), "right")
            .select(
                "*",
                F.explode(F.array_except("schedule", menu_schedule)).alias("window"),
            )
            .select(
                "fetch_id", *LISTING_KEY, *unpack_window("window"), label.alias("label")
            )
        )
