"""Comparisons of each listing's open minutes per week, regardless of how they are split into windows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenclock.functions import spans
from kitchenclock.functions.aggregates import sum_where
from kitchenclock.functions.clock import MINUTES_PER_DAY, MINUTES_PER_WEEK
from kitchenclock.functions.evaluation import with_column_evaluated_once
from kitchenclock.functions.labels import DEFAULT_TOLERANCE_MINUTES
from kitchenclock.functions.schedule import unpack_window, opening_minute_of_week
from kitchenclock.operators.fetches import (
    FEED_LISTING_KEY,
    FEEDS,
    LISTING_KEY,
    latest_per_feed_aggs,
    filter_on_both_feeds,
    unpivot_feeds,
)


def _with_open_intervals(schedule_pairs: DataFrame) -> DataFrame:
    """Add an ``edges`` struct to ``join_current_schedules`` rows: the open intervals of each feed and their union."""
    edge_columns = [
        *(spans.open_edges(feed).alias(feed) for feed in FEEDS),
        spans.either_edges(*FEEDS).alias("either"),
    ]
    return with_column_evaluated_once(schedule_pairs, "edges", F.struct(*edge_columns))


def join_kitchen_metros(kitchens: DataFrame, metros: DataFrame) -> DataFrame:
    """Join each kitchen's slug to its metro area, dropping kitchens with an unknown metro area."""
    return kitchens.select(F.col("b_name").alias("slug"), "metro_id").join(
        metros, "metro_id"
    )


def get_kitchen_time_zones(kitchens: DataFrame, metros: DataFrame) -> DataFrame:
    """Return the slug and time_zone of each kitchen whose metro area has a valid time zone."""
    zone_id = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), F.col("time_zone"))
    return join_kitchen_metros(kitchens, metros.where(zone_id.isNotNull())).select(
        "slug", "time_zone"
    )


def weekly_open_spans(schedules: DataFrame) -> DataFrame:
    """Merge the windows of each ``get_current_schedules`` row into maximal intervals, split at the end of the week."""
    edges_df = with_column_evaluated_once(
        schedules, "edges", spans.open_edges("schedule")
    )
    return edges_df.select(*FEED_LISTING_KEY, F.inline(spans.as_spans("edges")))


def open_minutes_overlap(schedule_pairs: DataFrame) -> DataFrame:
    """For each listing on both feeds, compute open minutes per feed, their intersection and intersection over union."""
    totals = {
        f"{side}_minutes": spans.total_minutes(F.col("edges")[side])
        for side in (*FEEDS, "either")
    }
    both_minutes = (
        F.col("rule_minutes") + F.col("menu_minutes") - F.col("either_minutes")
    )
    return (
        _with_open_intervals(filter_on_both_feeds(schedule_pairs))
        .withColumns(totals)
        .select(
            *LISTING_KEY,
            "rule_minutes",
            "menu_minutes",
            both_minutes.alias("both_minutes"),
            F.try_divide(both_minutes, "either_minutes").alias("overlap_share"),
        )
    )


def disagreement_spans(schedule_pairs: DataFrame) -> DataFrame:
    """Return the maximal intervals in which a listing on both feeds is open only on ``open_feed``."""

    def closed_only_on(feed: str) -> Column:
        return spans.symmetric_difference_edges(
            F.col("edges.either"), F.col("edges")[feed]
        )

    return (
        _with_open_intervals(schedule_pairs.where(F.col("rule") != F.col("menu")))
        .select(
            *LISTING_KEY,
            unpivot_feeds(closed_only_on("menu"), closed_only_on("rule")).alias(
                "open_feed", "one_sided"
            ),
        )
        .select(*LISTING_KEY, "open_feed", F.inline(spans.as_spans("one_sided")))
    )


def containment_check(
    schedule_pairs: DataFrame, tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES
) -> DataFrame:
    """For each current rule window, count the minutes in which the menu platform shows the listing as closed."""
    window = F.col("window")
    menu_edges = F.col("menu_edges")
    outside_minutes = F.col("outside_minutes")
    covered_this_week = spans.count_minutes_in_range(
        menu_edges, opening_minute_of_week(window), spans.window_end("window")
    )
    overflow_minutes = spans.window_end("window") - MINUTES_PER_WEEK
    covered_next_week = F.when(
        overflow_minutes > 0,
        spans.count_minutes_in_range(menu_edges, F.lit(0), overflow_minutes),
    ).otherwise(0)
    verdict = (
        F.when(outside_minutes.isNull(), "unknown")
        .when(outside_minutes == 0, "inside")
        .when(outside_minutes <= tolerance_minutes, "nearly_inside")
        .otherwise("outside")
    )
    return (
        schedule_pairs.withColumn("menu_edges", spans.open_edges("menu"))
        .select("*", F.explode("rule").alias("window"))
        .withColumn(
            "outside_minutes",
            spans.window_duration_minutes(window)
            - covered_this_week
            - covered_next_week,
        )
        .select(
            *LISTING_KEY,
            *unpack_window("window"),
            "outside_minutes",
            verdict.alias("verdict"),
        )
    )


def overlapping_windows(schedules: DataFrame) -> DataFrame:
    """Return the windows in ``get_current_schedules`` rows that overlap other windows of the same schedule.

    Uses a sweep line instead of a self-join: a single pass over a schedule's open and close events keeps running
    totals, and each window's result is the difference between the totals at its two events.
    """
    schedule = F.col("schedule")
    window = F.col("window")
    step = F.col("step")
    total_duration = F.aggregate(
        schedule, F.lit(0), lambda acc, x: acc + spans.window_duration_minutes(x)
    )
    has_overlap = total_duration > spans.total_minutes(spans.open_edges(schedule))

    # The week wraps around, so windows near the week boundary are duplicated one week earlier or later.
    start = opening_minute_of_week(window)
    end = spans.window_end("window")
    week_offsets = F.array(
        F.lit(0),
        F.when(end > MINUTES_PER_WEEK, -MINUTES_PER_WEEK),
        F.when(start < MINUTES_PER_DAY, MINUTES_PER_WEEK),
    )
    minute_by_step = F.create_map(
        F.lit(1), start + F.col("shift"), F.lit(-1), end + F.col("shift")
    )
    events = (
        schedules.where(has_overlap)
        .select(*FEED_LISTING_KEY, F.explode(schedule).alias("window"))
        .select("*", F.explode(F.array_compact(week_offsets)).alias("shift"))
        .select("*", F.explode(minute_by_step).alias("step", "minute"))
    )

    # Close events sort before open events at the same minute, so adjacent windows do not count as overlapping.
    sweep_spec = Window.partitionBy(*FEED_LISTING_KEY).orderBy(
        "minute", "step", "window"
    )
    open_before_event = F.col("opened") - F.col("closed") - step
    running_totals = events.withColumns(
        {
            "opened": F.count_if(step == 1).over(sweep_spec),
            "closed": F.count_if(step == -1).over(sweep_spec),
            "elapsed": F.col("minute") - F.lag("minute").over(sweep_spec),
        }
    ).withColumn(
        "crowded",
        F.sum(F.when(open_before_event >= 2, F.col("elapsed")).otherwise(0)).over(
            sweep_spec
        ),
    )
    return (
        running_totals.where("shift = 0")
        .groupBy(*FEED_LISTING_KEY, "window")
        .agg(
            (F.max("opened") - F.min("closed") - 1).alias("other_windows"),
            (F.max("crowded") - F.min("crowded")).cast("int").alias("shared_minutes"),
        )
        .where("other_windows > 0")
        .select(
            *FEED_LISTING_KEY,
            *unpack_window("window"),
            "other_windows",
            "shared_minutes",
        )
    )


def worst_listings_per_metro(
    schedule_pairs: DataFrame, kitchens: DataFrame, metros: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N listings per metro area, ranked by weekly minutes open on only one platform.

    Spark applies the limit to each input partition before the shuffle, so a large metro area does not cause skew.
    """
    mismatch_minutes = (
        F.col("rule_minutes") + F.col("menu_minutes") - 2 * F.col("both_minutes")
    )
    rank_spec = Window.partitionBy("metro_id").orderBy(
        F.desc("one_sided_minutes"), *LISTING_KEY
    )
    overlap_df = open_minutes_overlap(
        schedule_pairs.where(F.col("rule") != F.col("menu"))
    )
    return (
        with_column_evaluated_once(overlap_df, "one_sided_minutes", mismatch_minutes)
        .where("one_sided_minutes > 0")
        .join(join_kitchen_metros(kitchens, metros), "slug")
        .withColumn("place", F.row_number().over(rank_spec))
        .where(F.col("place") <= top_n)
        .select("metro_id", "metro_name", "place", *LISTING_KEY, "one_sided_minutes")
    )


def open_listings_by_slot(
    schedule_pairs: DataFrame,
    kitchens: DataFrame,
    metros: DataFrame,
    slot_minutes: int = 30,
) -> DataFrame:
    """Count the listings per metro area that are open on the rule feed, the menu feed and both at each slot's start.

    Each open interval emits +1 at its first slot and -1 after its last; a running sum gives the counts.
    """
    sides = (*FEEDS, "either")
    edges_by_side = F.map_from_arrays(
        F.lit(list(sides)), F.array(*(F.col("edges")[side] for side in sides))
    )
    deltas = (
        _with_open_intervals(
            schedule_pairs.join(join_kitchen_metros(kitchens, metros), "slug")
        )
        .select("metro_id", F.explode(edges_by_side).alias("side", "side_edges"))
        .select("*", F.posexplode("side_edges").alias("position", "edge"))
        .select(
            "metro_id",
            (F.ceil(F.col("edge") / slot_minutes) * slot_minutes)
            .cast("int")
            .alias("slot_minute"),
            "side",
            spans.edge_sign(F.col("position")).alias("step"),
        )
        .where(F.col("slot_minute") < MINUTES_PER_WEEK)
    )
    slots = F.sequence(F.lit(0), F.lit(MINUTES_PER_WEEK - 1), F.lit(slot_minutes))
    slot_grid = metros.select("metro_id", F.explode(slots).alias("slot_minute"))
    cumulative_spec = Window.partitionBy("metro_id").orderBy("slot_minute")
    rule_open, menu_open, either_open = (
        F.sum(side).over(cumulative_spec) for side in sides
    )
    return (
        deltas.unionByName(slot_grid, allowMissingColumns=True)
        .groupBy("metro_id", "slot_minute")
        .agg(*(sum_where(F.col("side") == side, "step").alias(side) for side in sides))
        .select(
            "metro_id",
            "slot_minute",
            rule_open.alias("rule_open"),
            menu_open.alias("menu_open"),
            (rule_open + menu_open - either_open).alias("both_open"),
        )
    )


def open_at_instants(
    schedules: DataFrame,
    kitchens: DataFrame,
    metros: DataFrame,
    instants: Sequence[datetime],
) -> DataFrame:
    """Return whether each platform showed each listing as open at each instant.

    This is a point-in-time lookup on ``extract_feed_schedules`` rows. Hours are evaluated in the local time of the
    kitchen's metro area; listings without a known time zone are excluded. The result is null for a feed with no
    schedule as of that instant.
    """
    local_time = F.convert_timezone(
        F.lit("UTC"), F.col("time_zone"), _to_utc_timestamp_ntz(F.col("instant"))
    )
    local_minute = (
        F.weekday(local_time) * MINUTES_PER_DAY
        + F.hour(local_time) * 60
        + F.minute(local_time)
    )
    return (
        schedules.select("*", F.explode(F.lit(sorted(set(instants)))).alias("instant"))
        .where(F.col("fetched_at") <= F.col("instant"))
        .groupBy("instant", *LISTING_KEY)
        .agg(*latest_per_feed_aggs())
        .join(get_kitchen_time_zones(kitchens, metros), "slug")
        .withColumn("local_minute", local_minute)
        .select(
            "instant",
            *LISTING_KEY,
            "local_minute",
            *(
                spans.covers_minute(
                    F.col(f"{f}.schedule"), F.col("local_minute")
                ).alias(f"{f}_open")
                for f in FEEDS
            ),
        )
    )


def _to_utc_timestamp_ntz(instant: Column) -> Column:
    return F.timestamp_add(
        "SECOND", F.unix_seconds(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def kitchen_peak_brands(schedule_pairs: DataFrame) -> DataFrame:
    """For each kitchen, compute the weekly minutes with any brand open on either feed, and the peak concurrent brands.

    Open and close events are pre-aggregated by minute, so a kitchen has at most 10081 rows regardless of brand count.
    """
    position = F.col("position")
    open_brands = F.col("open_brands")
    kitchen_spec = Window.partitionBy("slug")
    timeline_spec = kitchen_spec.orderBy("minute")
    is_peak = open_brands == F.col("peak_brands")
    return (
        schedule_pairs.select(
            "slug",
            F.posexplode(spans.either_edges(F.col("rule"), F.col("menu"))).alias(
                "position", "minute"
            ),
        )
        .groupBy("slug", "minute")
        .agg(
            F.sum(spans.edge_sign(position)).alias("step"),
            F.count_if(position == 0).alias("first_openings"),
        )
        .withColumns(
            {
                "open_brands": F.sum("step").over(timeline_spec),
                "lasts": F.lead("minute").over(timeline_spec) - F.col("minute"),
            }
        )
        .withColumn("peak_brands", F.max(open_brands).over(kitchen_spec))
        .groupBy("slug")
        .agg(
            F.sum("first_openings").alias("brands"),
            sum_where(open_brands > 0, "lasts").cast("int").alias("staffed_minutes"),
            F.max(open_brands).alias("peak_brands"),
            F.min(F.when(is_peak, F.col("minute"))).alias("peak_start"),
            sum_where(is_peak, "lasts").cast("int").alias("peak_minutes"),
        )
    )
