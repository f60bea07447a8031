"""Maintain the table of current opening hours on each platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions import menus, rules
from kitchenclock.functions.payload import Document
from kitchenclock.operators.current import current_hours, explode_schedule
from kitchenclock.operators.fetches import (
    FEED_LISTING_KEY,
    get_latest_schedules,
    with_listing_key,
)
from kitchenclock.operators.lines import select_by_feed, line_digest, parse_lines
from kitchenclock.sources.storage import materialize
from kitchenclock.sources.versioned import VersionedTable

SCHEMA = (
    "feed string, slug string, brand string, fetched_at timestamp, day string, open_min int, close_min int, "
    "origin string"
)


class CurrentHours:
    """Stores ``current_hours`` rows with their origin: 'kept' since the last rebuild, 'inserted' or 'replaced'."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = VersionedTable(
            spark, f"{base_dir}/current_hours", SCHEMA, keys=FEED_LISTING_KEY
        )

    def rebuild(self, rule_feed: DataFrame, menu_feed: DataFrame) -> None:
        """Overwrite the table with the current hours from both feeds."""
        self.table.replace(
            current_hours(rule_feed, menu_feed).withColumn("origin", F.lit("kept"))
        )

    def merge_delivery(self, lines: DataFrame) -> None:
        """Upsert export lines (line_id, line): insert new listings and replace schedules with strictly newer ones.

        Reads only the buckets of the delivered listings and writes only the listings that changed. The merge is
        idempotent.
        """
        latest = materialize(_get_latest_schedules(lines))
        existing = (
            self.table.read_keys(latest)
            .groupBy(*FEED_LISTING_KEY)
            .agg(F.max("fetched_at").alias("stored_at"))
        )
        stored_at = F.col("stored_at")
        origin = F.when(stored_at.isNull(), "inserted").when(
            F.col("fetched_at") > stored_at, "replaced"
        )
        changed = (
            latest.join(existing, list(FEED_LISTING_KEY), "left")
            .withColumn("origin", origin)
            .dropna(subset="origin")
        )
        self.table.upsert(
            explode_schedule(
                changed, *FEED_LISTING_KEY, "fetched_at", "origin", keep_empty=True
            ),
            "delivery",
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _get_latest_schedules(lines: DataFrame) -> DataFrame:
    """Return the schedule of the latest valid, usable line for each feed and listing.

    Duplicate lines are ranked by their first occurrence.
    """
    response = Document("response")
    schedule = select_by_feed(
        rules.schedule(rules.schedule_rules(response)),
        menus.schedule(menus.hour_blocks(response)),
    )
    deduplicated = (
        with_listing_key(parse_lines(lines))
        .where(
            F.col("fault").isNull()
            & select_by_feed(rules.is_usable(response), menus.is_usable(response))
        )
        .groupBy(
            *FEED_LISTING_KEY, "fetched_at", schedule.alias("schedule"), line_digest()
        )
        .agg(F.min("line_id").alias("fetch_id"))
    )
    return get_latest_schedules(deduplicated, *FEED_LISTING_KEY)
