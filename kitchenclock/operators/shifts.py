"""Window-by-window comparisons of the current schedules that avoid the main report's false positives.

Each function takes the output of ``fetches.join_current_schedules`` and operates row by row, so none needs a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions.clock import MINUTES_PER_DAY, weekday_name, wrap_at_midnight
from kitchenclock.functions.labels import (
    DEFAULT_TOLERANCE_MINUTES,
    IN_RANGE,
    OUT_OF_RANGE,
    within_tolerance_label,
)
from kitchenclock.functions.schedule import (
    close_minute,
    day_index,
    has_window_within_tolerance,
    open_minute,
    schedule_or_empty,
    unpack_window,
    windows_on_day,
)
from kitchenclock.operators.fetches import (
    FEEDS,
    LISTING_KEY,
    filter_on_both_feeds,
    unpivot_feeds,
)


def _wrapped_diff(edge: str) -> Column:
    return wrap_at_midnight(F.col(f"rule_{edge}_min") - F.col(f"menu_{edge}_min"))


def _is_within_tolerance(tolerance_minutes: int) -> Column:
    return (F.abs(_wrapped_diff("open")) <= tolerance_minutes) & (
        F.abs(_wrapped_diff("close")) <= tolerance_minutes
    )


def paired_shifts(
    schedule_pairs: DataFrame, tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES
) -> DataFrame:
    """Match each day's windows across the feeds by position and label each shift.

    Time differences wrap at midnight. A shift missing from one feed is labelled 'Rule only' or 'Menu only'.
    """
    shifts = F.arrays_zip(
        *(
            windows_on_day(schedule_or_empty(F.col(feed)), F.col("day_index")).alias(
                feed
            )
            for feed in FEEDS
        )
    )
    minute_columns = [
        get_minute(F.col("shift")[feed]).alias(f"{feed}_{edge}_min")
        for feed in FEEDS
        for edge, get_minute in (("open", open_minute), ("close", close_minute))
    ]
    verdict = (
        F.when(F.col("menu_open_min").isNull(), "Rule only")
        .when(F.col("rule_open_min").isNull(), "Menu only")
        .when(_is_within_tolerance(0), IN_RANGE)
        .when(
            _is_within_tolerance(tolerance_minutes),
            within_tolerance_label(tolerance_minutes),
        )
        .otherwise(OUT_OF_RANGE)
    )
    return (
        schedule_pairs.select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_index")
        )
        .select(
            *LISTING_KEY, "day_index", F.posexplode(shifts).alias("position", "shift")
        )
        .select(
            *LISTING_KEY,
            weekday_name("day_index").alias("day"),
            (F.col("position") + 1).alias("shift_no"),
            *minute_columns,
        )
        .withColumn("verdict", verdict)
    )


def mismatch_causes(
    schedule_pairs: DataFrame, tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES
) -> DataFrame:
    """Classify the likely cause of the mismatch for each shift present on both feeds with different times."""
    open_diff = F.col("open_diff")
    close_diff = F.col("close_diff")
    half_day = MINUTES_PER_DAY // 2
    closes_across_midnight = (
        F.abs(F.col("rule_close_min") - F.col("menu_close_min")) == MINUTES_PER_DAY - 1
    )
    cause = (
        F.when((open_diff == 0) & closes_across_midnight, "midnight_notation")
        .when(_is_within_tolerance(tolerance_minutes), "small_gap")
        .when((open_diff % half_day == 0) & (close_diff % half_day == 0), "am_pm")
        .when((open_diff == close_diff) & (open_diff % 60 == 0), "zone_shift")
        .when(close_diff == 0, "open_only")
        .when(open_diff == 0, "close_only")
        .otherwise("both_ends")
    )
    return (
        paired_shifts(schedule_pairs.where(F.col("rule") != F.col("menu")))
        .withColumns(
            {"open_diff": _wrapped_diff("open"), "close_diff": _wrapped_diff("close")}
        )
        .where((open_diff != 0) | (close_diff != 0))
        .select(
            *LISTING_KEY,
            "day",
            "shift_no",
            "open_diff",
            "close_diff",
            cause.alias("cause"),
        )
    )


def nearest_windows(schedule_pairs: DataFrame) -> DataFrame:
    """Match each current window to the nearest window of the same day on the other feed, if there is one.

    The distance is the sum of the absolute open and close time differences, each wrapped at midnight. Ties go to the
    earlier window.
    """
    window = F.col("window")

    def score_candidate(candidate: Column) -> Column:
        diffs = (
            F.abs(wrap_at_midnight(get_minute(window) - get_minute(candidate)))
            for get_minute in (open_minute, close_minute)
        )
        return F.struct(sum(diffs).alias("distance"), candidate.alias("window"))

    def pair_schedules(feed: str, other_feed: str) -> Column:
        return F.struct(F.col(feed).alias("own"), F.col(other_feed).alias("other"))

    nearest = F.array_min(
        F.transform(
            windows_on_day(F.col("sides.other"), day_index(window)), score_candidate
        )
    )
    return (
        schedule_pairs.select(
            *LISTING_KEY,
            unpivot_feeds(
                pair_schedules("rule", "menu"), pair_schedules("menu", "rule")
            ).alias("feed", "sides"),
        )
        .select("*", F.explode("sides.own").alias("window"))
        .withColumn("nearest", nearest)
        .select(
            "feed",
            *LISTING_KEY,
            *unpack_window("window"),
            open_minute("nearest.window").alias("other_open_min"),
            close_minute("nearest.window").alias("other_close_min"),
            F.col("nearest.distance").alias("distance_minutes"),
        )
    )


def hours_fix_list(
    schedule_pairs: DataFrame, tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES
) -> DataFrame:
    """Return the windows to 'add' to and 'remove' from the rule platform so its hours match the menu platform's."""

    def unmatched_windows(feed: str, other_feed: str) -> Column:
        return F.filter(
            F.array_except(feed, other_feed),
            lambda window: ~has_window_within_tolerance(
                F.col(other_feed), window, tolerance_minutes
            ),
        )

    edits = F.create_map(
        F.lit("add"),
        unmatched_windows("menu", "rule"),
        F.lit("remove"),
        unmatched_windows("rule", "menu"),
    )
    return (
        filter_on_both_feeds(schedule_pairs)
        .select(*LISTING_KEY, F.explode(edits).alias("edit", "windows"))
        .select(*LISTING_KEY, "edit", F.explode("windows").alias("window"))
        .select(*LISTING_KEY, "edit", *unpack_window("window"))
    )
