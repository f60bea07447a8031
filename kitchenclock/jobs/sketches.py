"""Approximate distinct counts of listings and schedules per feed, using daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions.instants import week_start_date, utc_date
from kitchenclock.operators.fetches import LISTING_KEY, extract_feed_schedules
from kitchenclock.sources.versioned import VersionedTable

# 2^14 registers take about 8 KB and have a standard error of 0.8%.
LOG2_REGISTERS = 14


class DailySketches:
    """Stores a listing sketch and a schedule sketch per feed and UTC date. Longer periods are rolled up from these."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "feed string, fetch_date date, listings binary, schedules binary"
        self.table = VersionedTable(spark, f"{base_dir}/daily_sketches", schema)

    def add(self, rule_feed: DataFrame, menu_feed: DataFrame) -> None:
        """Merge the usable fetches from both feeds into the sketches. Adding the same rows again has no effect."""
        new_sketches = (
            extract_feed_schedules(rule_feed, menu_feed)
            .select(
                "feed",
                utc_date(F.col("fetched_at")).alias("fetch_date"),
                F.xxhash64(*LISTING_KEY).alias("listings"),
                F.xxhash64("schedule").alias("schedules"),
            )
            .groupBy("feed", "fetch_date")
            .agg(
                *(
                    F.hll_sketch_agg(column, LOG2_REGISTERS).alias(column)
                    for column in ("listings", "schedules")
                )
            )
        )
        union_aggs = (
            F.hll_union_agg(column).alias(column)
            for column in ("listings", "schedules")
        )
        self.table.replace(
            self.table.read()
            .unionByName(new_sketches)
            .groupBy("feed", "fetch_date")
            .agg(*union_aggs)
        )

    def estimates(self) -> DataFrame:
        """Return estimated distinct counts per feed at three grains: 'day', 'week' (Monday to Sunday) and 'all'."""
        date = F.col("fetch_date")
        periods = F.create_map(
            F.lit("day"),
            date,
            F.lit("week"),
            week_start_date(date),
            F.lit("all"),
            F.lit(None),
        )
        return (
            self.table.read()
            .select("*", F.explode(periods).alias("grain", "period"))
            .groupBy("feed", "grain", "period")
            .agg(
                F.coalesce("period", F.min(date)).alias("period_start"),
                *(
                    F.hll_sketch_estimate(F.hll_union_agg(column)).alias(column)
                    for column in ("listings", "schedules")
                ),
            )
            .drop("period")
        )
