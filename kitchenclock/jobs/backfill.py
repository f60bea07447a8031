"""Date-partitioned archive of cleaned opening-hours windows, backfilled in weekly batches by load time."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions.instants import week_start_date, utc_date
from kitchenclock.jobs.load_periods import get_load_times, loaded_between
from kitchenclock.operators.current import explode_schedule
from kitchenclock.operators.fetches import (
    FEEDS,
    FETCH_KEY,
    LISTING_KEY,
    get_fetch_times,
    extract_feed_schedules,
    is_feed,
)
from kitchenclock.sources.inputs import Feeds
from kitchenclock.sources.versioned import VersionedTable

SCHEMA = (
    "feed string, fetch_id bigint, slug string, brand string, fetched_at timestamp, loaded_at timestamp, "
    "day string, open_min int, close_min int, fetch_date date"
)


class HoursArchive:
    """Stores each ``clean_hours`` row exactly once, partitioned by UTC fetch date.

    Late-arriving rows are appended to earlier partitions.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = VersionedTable(
            spark, f"{base_dir}/hours_archive", SCHEMA, partition_by="fetch_date"
        )

    def backfill(
        self, rule_feed: DataFrame, menu_feed: DataFrame, max_batches: int | None = None
    ) -> int:
        """Archive each load week that has no committed batch, oldest first, and return the number of batches run.

        A batch's tag encodes its week and the row count of each feed. A week that gains a row is therefore
        reprocessed, however old the row's loaded_at, and only the missing fetches are appended. ``max_batches`` limits
        the number of batches in this run.
        """
        feeds = Feeds(rule_feed, menu_feed)
        by_week = get_load_times(feeds).groupBy(
            week_start_date(utc_date(F.col("loaded_at")))
        )
        weekly_counts = sorted(
            by_week.agg(*(F.count_if(is_feed(feed)) for feed in FEEDS)).collect()
        )
        week_by_tag = {
            f"week-{monday}-rule-{n_rule}-menu-{n_menu}": monday
            for monday, n_rule, n_menu in weekly_counts
        }
        committed_tags = {commit.tag for commit in self.table.commits()}
        pending_tags = [tag for tag in week_by_tag if tag not in committed_tags][
            :max_batches
        ]
        for tag in pending_tags:
            start = datetime.combine(week_by_tag[tag], time(), UTC)
            batch = feeds.where(loaded_between(start, start + timedelta(weeks=1)))
            fetch_dates = (
                get_fetch_times(*batch)
                .select(utc_date(F.col("fetched_at")))
                .distinct()
                .collect()
            )
            self.table.append(
                _build_archive_rows(
                    batch, self.table.read_parts(date for (date,) in fetch_dates)
                ),
                tag,
            )
        return len(pending_tags)

    def read(self) -> DataFrame:
        return self.table.read()

    def summary(self) -> DataFrame:
        """Count windows, fetches, listings and late windows (loaded after their fetch date) per feed and date."""
        is_late = utc_date(F.col("loaded_at")) > F.col("fetch_date")
        return (
            self.read()
            .groupBy("feed", "fetch_date", "fetch_id", *LISTING_KEY)
            .agg(
                F.count("*").alias("windows"), F.count_if(is_late).alias("late_windows")
            )
            .groupBy("feed", "fetch_date")
            .agg(
                F.sum("windows").alias("windows"),
                F.count("*").alias("fetches"),
                F.count_distinct(*LISTING_KEY).alias("listings"),
                F.sum("late_windows").alias("late_windows"),
            )
        )


def _build_archive_rows(batch: Feeds, archived_df: DataFrame) -> DataFrame:
    # Duplicates of a fetch have the same loaded_at, so they always fall in the same weekly batch.
    fetches = extract_feed_schedules(*batch, "loaded_at").dropDuplicates(FETCH_KEY)
    fetches = fetches.join(
        archived_df.select(*FETCH_KEY).distinct(), FETCH_KEY, "left_anti"
    )
    fetches = fetches.withColumn("fetch_date", utc_date(F.col("fetched_at")))
    # Rebalance by date to write few files per partition; Spark splits any date that is too large for one task.
    rebalanced = fetches.hint("rebalance", "fetch_date")
    return explode_schedule(
        rebalanced,
        "feed",
        "fetch_id",
        *LISTING_KEY,
        "fetched_at",
        "loaded_at",
        "fetch_date",
    )
