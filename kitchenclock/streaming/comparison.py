"""Streaming jobs that compare the two platforms."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions.instants import epoch_period_index, seconds_between
from kitchenclock.jobs.refresh import WindowCounts
from kitchenclock.operators.fetches import (
    FEEDS,
    FETCH_KEY,
    LISTING_KEY,
    extract_feed_schedules,
    is_feed,
    latest_per_feed_aggs,
    status_columns,
)
from kitchenclock.operators.reconcile import (
    count_windows,
    label_counts,
    listing_key_columns,
)
from kitchenclock.operators.windows import NAME_COLUMNS, all_windows
from kitchenclock.sources.inputs import Feeds
from kitchenclock.streaming.base import StreamingJob, cached
from kitchenclock.streaming.new_fetches import SeenFetchStore


class MismatchCountStream(StreamingJob):
    """Maintains report row counts per listing and label. Each micro-batch recomputes only the affected listings."""

    table_name = "mismatch_counts"
    schema = (
        "slug string, brand string, in_range_rows bigint, near_rows bigint, out_of_range_rows bigint, "
        "unknown_rows bigint"
    )
    keys = LISTING_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = WindowCounts(spark, folder)

    def stream(self, feeds: Feeds) -> DataFrame:
        return all_windows(*feeds).dropna(subset=list(NAME_COLUMNS))

    def write_batch(self, batch: DataFrame, tag: str) -> None:
        with cached(count_windows(batch)) as counts_df:
            self.counts.add(counts_df, tag)
        self.table.upsert(
            self.counts.touched_report(tag)
            .groupBy(*listing_key_columns())
            .agg(*label_counts()),
            tag,
        )


class ListingStatusStream(StreamingJob):
    """Tracks whether each listing's current schedules match. State is the latest usable fetch per listing and feed."""

    table_name = "listing_status"
    schema = "slug string, brand string, rule_fetch_id bigint, menu_fetch_id bigint, status string"
    keys = LISTING_KEY

    def stream(self, feeds: Feeds) -> DataFrame:
        return (
            extract_feed_schedules(*feeds)
            .groupBy(*LISTING_KEY)
            .agg(*latest_per_feed_aggs())
            .select(*LISTING_KEY, *status_columns())
        )


class FetchPairStream(StreamingJob):
    """Appends pairs of a listing's rule and menu fetches at most ``within`` apart, and whether their schedules match.

    Each fetch is stored once, and a micro-batch is joined only with the stored date partitions near its own dates.
    Timestamps are bucketed into periods of twice ``within``, so a fetch's matches fall in two buckets. The bucket is
    part of the join key. Because this is a batch join, Spark can split even a single skewed bucket of a frequently
    polled listing across many tasks.
    """

    table_name = "fetch_pairs"
    schema = (
        "rule_fetch_id bigint, menu_fetch_id bigint, slug string, brand string, rule_fetched_at timestamp, "
        "menu_fetched_at timestamp, agrees boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, folder)
        self.within = within
        self.seen = SeenFetchStore(
            self, "slug string, brand string, fetched_at timestamp, schedule array<int>"
        )

    def stream(self, feeds: Feeds) -> DataFrame:
        return extract_feed_schedules(*feeds)

    def write_batch(self, batch: DataFrame, tag: str) -> None:
        with cached(batch.dropDuplicates(FETCH_KEY)) as deduped_df:
            new_df = self.seen.add(deduped_df, tag)
        candidates_df = self.seen.around(new_df, self.within)
        old_rules_df = candidates_df.where(is_feed("rule")).join(
            new_df.select(*FETCH_KEY), FETCH_KEY, "left_anti"
        )
        new_rule_pairs_df = self.pairs(
            new_df.where(is_feed("rule")), candidates_df.where(is_feed("menu"))
        )
        self.table.append(
            new_rule_pairs_df.unionByName(
                self.pairs(old_rules_df, new_df.where(is_feed("menu")))
            ),
            tag,
        )

    def pairs(self, rule_df: DataFrame, menu_df: DataFrame) -> DataFrame:
        half_period = epoch_period_index(F.col("fetched_at"), self.within)
        rule_df = rule_df.withColumn(
            "period",
            F.explode(
                F.array(F.floor((half_period - 1) / 2), F.floor((half_period + 1) / 2))
            ),
        )
        menu_df = menu_df.withColumn("period", F.floor(half_period / 2))
        gap_seconds = F.abs(
            seconds_between(F.col("rule.fetched_at"), F.col("menu.fetched_at"))
        )
        return (
            rule_df.alias("rule")
            .join(menu_df.alias("menu"), [*LISTING_KEY, "period"])
            .where(gap_seconds <= self.within.total_seconds())
            .select(
                *LISTING_KEY,
                *(
                    F.col(f"{feed}.fetch_id").alias(f"{feed}_fetch_id")
                    for feed in FEEDS
                ),
                *(
                    F.col(f"{feed}.fetched_at").alias(f"{feed}_fetched_at")
                    for feed in FEEDS
                ),
                (F.col("rule.schedule") == F.col("menu.schedule")).alias("agrees"),
            )
        )
