"""Detect anomalous current schedules that are probably wrong, even when both platforms agree on them.

A schedule's *pattern* is a bitmask of the eight three-hour day parts in which it is usually open. Two patterns are
*similar* if their Hamming distance is at most 1, so a half-hour shift is tolerated but an AM/PM mix-up is not.

A schedule's *plausibility* is the estimated probability of a similar pattern. It is computed by hierarchical smoothing:
first over all other listings in the feed, then those in the metro area, those of the brand, and finally the listing's
own schedule history. Each level blends its observed share with the previous estimate as a prior, so a large uniform
chain has a strong influence and a single-kitchen brand has none.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenclock.functions import spans
from kitchenclock.functions.aggregates import latest_fetch_struct
from kitchenclock.functions.clock import MINUTES_PER_DAY, MINUTES_PER_WEEK
from kitchenclock.functions.evaluation import with_column_evaluated_once
from kitchenclock.operators.fetches import (
    FEED_LISTING_KEY,
    LISTING_KEY,
    extract_feed_schedules,
)
from kitchenclock.sources.storage import materialize

DAY_PARTS = 8
PART_MINUTES = MINUTES_PER_DAY // DAY_PARTS

# Peer groups from broadest to narrowest, and the weight of the prior at each level as a pseudo-count of peers.
PEER_KEYS = {
    "feed": ["feed"],
    "metro": ["feed", "metro_id"],
    "brand": ["feed", "brand"],
}
PRIOR_WEIGHTS_BY_LEVEL = {"feed": 1, "metro": 50, "brand": 2, "past": 1}


def find_unusual_schedules(
    rule_feed: DataFrame,
    menu_feed: DataFrame,
    kitchens: DataFrame,
    max_plausibility: float = 0.01,
) -> DataFrame:
    """Return the non-empty current schedules with plausibility below ``max_plausibility``.

    ``usual_hours`` renders the pattern starting at midnight, e.g. '...#####'. The share columns give the fraction of
    similar patterns among the metro area's listings, the brand's listings and the listing's own earlier schedules.
    A share is null if there are no peers at that level.
    """
    metros = kitchens.select(F.col("b_name").alias("slug"), "metro_id")
    listings = materialize(
        _current_patterns(extract_feed_schedules(rule_feed, menu_feed)).join(
            metros, "slug", "left"
        )
    )
    scored = listings
    for level, keys in PEER_KEYS.items():
        # With both sides materialized, Spark can broadcast the histograms if they are small or else split skewed keys.
        histograms = (
            listings.groupBy(*keys, "pattern")
            .count()
            .groupBy(*keys)
            .agg(_histogram(level))
        )
        scored = scored.join(materialize(histograms), keys, "left").transform(
            _count_peers, level
        )

    plausibility = F.lit(0.5)
    for level, prior_weight in PRIOR_WEIGHTS_BY_LEVEL.items():
        plausibility = (F.col(f"{level}_alike") + prior_weight * plausibility) / (
            F.col(f"{level}_peers") + prior_weight
        )
    return scored.select(
        *FEED_LISTING_KEY,
        "metro_id",
        F.translate(F.lpad(F.bin("pattern"), DAY_PARTS, "0"), "01", ".#").alias(
            "usual_hours"
        ),
        "weekly_minutes",
        *(_matching_peer_share(level) for level in ("metro", "brand", "past")),
        plausibility.alias("plausibility"),
        "platforms_agree",
    ).where(F.col("plausibility") < max_plausibility)


def _current_patterns(schedules: DataFrame) -> DataFrame:
    """Return each non-empty current schedule's pattern, weekly minutes, cross-feed agreement and history counts."""
    distinct_schedules = schedules.groupBy(*FEED_LISTING_KEY, "schedule").agg(
        latest_fetch_struct("schedule").alias("last")
    )
    same_schedule_window = Window.partitionBy(*LISTING_KEY, "last.schedule")
    return (
        _with_pattern(distinct_schedules)
        .groupBy(*FEED_LISTING_KEY, "pattern")
        .agg(F.count("pattern").alias("count"), F.max("last").alias("last"))
        .repartition(*LISTING_KEY)
        .groupBy(*FEED_LISTING_KEY)
        .agg(
            _histogram("past"),
            F.max_by("pattern", "last").alias("pattern"),
            F.max("last").alias("last"),
        )
        .where(F.col("pattern").isNotNull())
        .withColumn("platforms_agree", F.count("*").over(same_schedule_window) == 2)
        .withColumn(
            "weekly_minutes", spans.total_minutes(spans.open_edges("last.schedule"))
        )
        .drop("last")
        .transform(_count_peers, "past")
    )


def _with_pattern(schedules: DataFrame) -> DataFrame:
    """Add ``pattern``, a bitmask of day parts with at least half the maximum open minutes; null if never open."""

    def add_open_minutes(acc: Column, start: Column) -> Column:
        return acc + spans.count_minutes_in_range(
            F.col("edges"), start, start + PART_MINUTES
        )

    def sum_weekly_minutes(part_start: Column) -> Column:
        starts = F.sequence(
            part_start, F.lit(MINUTES_PER_WEEK - 1), F.lit(MINUTES_PER_DAY)
        )
        return F.aggregate(starts, F.lit(0), add_open_minutes)

    minutes_per_part = F.transform(
        F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1), F.lit(PART_MINUTES)),
        sum_weekly_minutes,
    )
    max_minutes = F.array_max("parts")
    bitmask = F.aggregate(
        "parts",
        F.lit(0),
        lambda acc, minutes: acc * 2 + (minutes * 2 >= max_minutes).cast("int"),
    )
    with_parts = with_column_evaluated_once(
        with_column_evaluated_once(schedules, "edges", spans.open_edges("schedule")),
        "parts",
        minutes_per_part,
    )
    return with_parts.withColumn("pattern", F.when(max_minutes > 0, bitmask))


def _matching_peer_share(level: str) -> Column:
    return F.try_divide(f"{level}_alike", f"{level}_peers").alias(f"{level}_share")


def _histogram(level: str) -> Column:
    """Collect a group's (pattern, count) rows into a histogram of at most 256 entries."""
    return F.collect_list(F.struct("pattern", "count")).alias(f"{level}_histogram")


def _count_peers(listings: DataFrame, level: str) -> DataFrame:
    """Replace the histogram with counts of all peers and of similar peers, excluding the row's own schedule."""

    def count_excluding_self(entries: Column) -> Column:
        return F.zeroifnull(
            F.aggregate(
                entries,
                F.lit(-1).cast("bigint"),
                lambda acc, entry: acc + entry["count"],
            )
        )

    histogram = F.col(f"{level}_histogram")
    similar_entries = F.filter(
        histogram,
        lambda entry: F.bit_count(entry["pattern"].bitwiseXOR(F.col("pattern"))) <= 1,
    )
    counts = {
        f"{level}_peers": count_excluding_self(histogram),
        f"{level}_alike": count_excluding_self(similar_entries),
    }
    return listings.withColumns(counts).drop(f"{level}_histogram")
