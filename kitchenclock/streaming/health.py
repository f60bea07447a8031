"""Streaming jobs that monitor fetch failures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenclock.functions.instants import (
    epoch_period_index,
    seconds_between,
    utc_hour_start,
)
from kitchenclock.operators.fetches import (
    FEED_LISTING_KEY,
    FETCH_KEY,
    get_fetch_outcomes,
    has_listing_key,
)
from kitchenclock.sources.inputs import Feeds
from kitchenclock.streaming.new_fetches import DeduplicatingFetchJob


class HourlyHealthStream(DeduplicatingFetchJob):
    """Maintains the failure rate per feed and UTC hour of ``fetched_at``, to distinguish outages from real closures."""

    table_name = "hourly_health"
    schema = "feed string, hour_start timestamp, fetches bigint, failed_fetches bigint, failure_rate double"
    keys = ("feed", "hour_start")

    def stream(self, feeds: Feeds) -> DataFrame:
        return get_fetch_outcomes(*feeds).select(*FETCH_KEY, "fetched_at", "usable")

    def result_for(self, new_df: DataFrame) -> DataFrame:
        count_columns = ("fetches", "failed_fetches")
        delta_df = new_df.select(
            "feed",
            utc_hour_start(F.col("fetched_at")),
            F.lit(1),
            (~F.col("usable")).cast("int"),
        )
        delta_df = delta_df.toDF(*self.keys, *count_columns)
        return (
            self.table.read_keys(delta_df)
            .select(*delta_df.columns)
            .unionByName(delta_df)
            .groupBy(*self.keys)
            .agg(*(F.sum(column).alias(column) for column in count_columns))
            .withColumn("failure_rate", F.col("failed_fetches") / F.col("fetches"))
        )


class FailureBurstStream(DeduplicatingFetchJob):
    """Sessionizes each listing's failed fetches into bursts, so that retries raise a single incident.

    Spark's session windows require a watermark, but here an arbitrarily late row may extend a burst or merge two. Each
    micro-batch is therefore merged with the stored bursts of its listings. Isolated failures are also stored, because
    later rows may extend them into a burst.
    """

    table_name = "failure_bursts"
    schema = "feed string, slug string, brand string, started_at timestamp, ended_at timestamp, failures bigint"
    keys = FEED_LISTING_KEY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self.max_gap = max_gap

    def stream(self, feeds: Feeds) -> DataFrame:
        return get_fetch_outcomes(*feeds).where(has_listing_key() & ~F.col("usable"))

    def result_for(self, new_df: DataFrame) -> DataFrame:
        # Failures in the same max_gap-sized period always share a burst, so pre-aggregate per listing and period.
        partial_bursts_df = (
            new_df.groupBy(
                *FEED_LISTING_KEY,
                epoch_period_index(F.col("fetched_at"), self.max_gap).alias("period")
            )
            .agg(
                *_burst_bounds("fetched_at", "fetched_at"),
                F.count("*").alias("failures")
            )
            .drop("period")
        )
        return self._merge(self.table.read_keys(new_df).unionByName(partial_bursts_df))

    def read(self) -> DataFrame:
        return self.table.read().where("failures >= 2")

    def _merge(self, partial_bursts_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*FEED_LISTING_KEY).orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_bursts_df.withColumn(
                "gap", seconds_between(prev_max_end, F.col("started_at"))
            )
            .withColumn(
                "burst",
                F.count_if(F.col("gap") > self.max_gap.total_seconds()).over(
                    window_spec
                ),
            )
            .groupBy(*FEED_LISTING_KEY, "burst")
            .agg(
                *_burst_bounds("started_at", "ended_at"),
                F.sum("failures").alias("failures")
            )
        )


def _burst_bounds(start_column: str, end_column: str) -> list[Column]:
    return [
        F.min(start_column).alias("started_at"),
        F.max(end_column).alias("ended_at"),
    ]
