"""Normalized views of each platform's past and current published hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions import menus, rules
from kitchenclock.functions.aggregates import latest_fetch_struct
from kitchenclock.functions.clock import WEEKDAYS, format_time
from kitchenclock.functions.payload import string_or_null
from kitchenclock.functions.schedule import (
    close_minute,
    count_missing_windows,
    open_minute,
    unpack_window,
    windows_on_day,
)
from kitchenclock.operators.fetches import (
    FEED_LISTING_KEY,
    LISTING_KEY,
    get_current_menu_schedules,
    get_current_schedules,
    get_fetch_outcomes,
    extract_feed_schedules,
    has_listing_key,
    get_latest_fetches,
    parse_rule_fetches,
    with_listing_key,
)
from kitchenclock.operators.timeline import Running, Timeline
from kitchenclock.operators.windows import expand_day_flags, parse_responses
from kitchenclock.sources.storage import materialize


def explode_schedule(
    schedules: DataFrame, *keep_columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode ``schedule`` into one row per window. With ``keep_empty``, an empty schedule yields a null window."""
    explode = F.explode_outer if keep_empty else F.explode
    return schedules.select(*keep_columns, explode("schedule").alias("window")).select(
        *keep_columns, *unpack_window("window")
    )


def clean_hours(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return each distinct fetch's distinct valid windows, covering every weekday of a rule, with times in minutes."""
    fetches = extract_feed_schedules(rule_feed, menu_feed).distinct()
    return explode_schedule(fetches, "feed", "fetch_id", *LISTING_KEY, "fetched_at")


def current_hours(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return the windows of each current schedule. A null day means that the listing is known but has no hours."""
    return explode_schedule(
        get_current_schedules(rule_feed, menu_feed),
        *FEED_LISTING_KEY,
        "fetched_at",
        keep_empty=True,
    )


def latest_responses(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return each listing's latest usable fetch per feed, with counts of usable fetches and subsequent failures."""
    usable = F.col("usable")
    return (
        Timeline.of(
            get_fetch_outcomes(rule_feed, menu_feed, "vb_name")
            .where(has_listing_key())
            .distinct()
        )
        .scan(
            FEED_LISTING_KEY,
            ("fetched_at", "fetch_id"),
            recovers=Running("max", F.when(usable, True), "after"),
        )
        .rows()
        .groupBy(*FEED_LISTING_KEY)
        .agg(
            latest_fetch_struct("vb_name", where=usable).alias("last"),
            F.count_if(usable).alias("usable_fetches"),
            F.count_if(~usable & F.col("recovers").isNull()).alias("later_failures"),
        )
        .where("usable_fetches > 0")
        .select(
            *FEED_LISTING_KEY,
            "last.vb_name",
            "last.fetch_id",
            "last.fetched_at",
            "usable_fetches",
            "later_failures",
        )
    )


def menu_window_sources(menu_feed: DataFrame) -> DataFrame:
    """Trace each weekday window of a listing's latest usable menu fetch to its menu, section and block.

    Positions are zero-based and include skipped elements. Times are returned as published, without validation.
    """
    parsed, response = parse_responses(with_listing_key(menu_feed))
    fetches = parsed.withColumns(
        {
            "usable": menus.is_usable(response),
            "menus": menus.extract_menu_entries(response),
        }
    )
    blocks = (
        get_latest_fetches(fetches, "menus")
        .select(*LISTING_KEY, F.inline("menus").alias("menu_key", "menu"))
        .select("*", F.posexplode("menu.sections").alias("section_no", "section"))
        .withColumn("section_title", string_or_null(F.col("section.title")))
        .select("*", F.posexplode("section.regularHours").alias("block_no", "block"))
    )
    windows = expand_day_flags(
        blocks, *LISTING_KEY, "menu_key", "section_no", "section_title", "block_no"
    )
    return windows.where(F.col("day").isNotNull())


def weekly_schedule_grid(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Pivot each current schedule to one row with a column per weekday, e.g. '11:00-14:00,17:00-01:30' or 'closed'."""

    def format_window(window: Column) -> Column:
        return F.concat_ws(
            "-", format_time(open_minute(window)), format_time(close_minute(window))
        )

    def format_day(day: Column) -> Column:
        return F.array_join(
            F.transform(windows_on_day(F.col("schedule"), day), format_window), ","
        )

    formatted_days = F.transform(
        F.sequence(F.lit(0), F.lit(len(WEEKDAYS) - 1)), format_day
    )
    week = F.transform(
        formatted_days, lambda text: F.when(text == "", "closed").otherwise(text)
    )
    return (
        get_current_schedules(rule_feed, menu_feed)
        .withColumn("week", week)
        .select(
            *FEED_LISTING_KEY,
            *(F.col("week")[index].alias(day) for index, day in enumerate(WEEKDAYS)),
        )
    )


def catalog_agreement(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Compare the current menu schedule with every current rule catalog to detect hours entered in the wrong one."""
    current_menus = get_current_menu_schedules(menu_feed).select(
        *LISTING_KEY, "schedule"
    )
    menu_schedule = F.col("schedule")
    catalog_schedule = F.col("catalog_schedule")
    return (
        get_latest_fetches(parse_rule_fetches(rule_feed), "catalogs")
        .join(current_menus.hint("merge"), list(LISTING_KEY))
        .select(
            *LISTING_KEY, "schedule", F.explode("catalogs").alias("catalog", "content")
        )
        .withColumn("catalog_schedule", rules.schedule("content.schedule_rules"))
        .select(
            *LISTING_KEY,
            "catalog",
            F.size(catalog_schedule).cast("bigint").alias("catalog_windows"),
            F.size(menu_schedule).cast("bigint").alias("menu_windows"),
            F.size(F.array_intersect(catalog_schedule, menu_schedule))
            .cast("bigint")
            .alias("shared_windows"),
            (catalog_schedule == menu_schedule).alias("agrees"),
        )
    )


def brand_standard_hours(
    rule_feed: DataFrame, menu_feed: DataFrame, min_listings: int = 3
) -> DataFrame:
    """Measure how far each open listing deviates from its brand's most common schedule on the same feed.

    Ties are broken by the smallest slug. Brands with fewer than ``min_listings`` open listings on a feed are excluded.
    """
    schedules = get_current_schedules(rule_feed, menu_feed).select(
        *FEED_LISTING_KEY, "schedule"
    )
    listings = materialize(schedules.where(F.size("schedule") > 0))
    standards = (
        listings.groupBy("feed", "brand", "schedule")
        .agg(F.count("*").alias("holders"), F.min("slug").alias("first_slug"))
        .groupBy("feed", "brand")
        .agg(
            F.sum("holders").alias("brand_listings"),
            F.max("holders").alias("standard_listings"),
            F.min_by("schedule", F.struct(-F.col("holders"), "first_slug")).alias(
                "standard"
            ),
        )
        .where(F.col("brand_listings") >= min_listings)
    )
    # With both sides materialized, Spark broadcasts the standards if small and otherwise splits skewed partitions.
    return listings.join(materialize(standards), ["feed", "brand"]).select(
        "feed",
        "brand",
        "slug",
        "brand_listings",
        "standard_listings",
        count_missing_windows(F.col("schedule"), F.col("standard")).alias(
            "extra_windows"
        ),
        count_missing_windows(F.col("standard"), F.col("schedule")).alias(
            "missing_windows"
        ),
    )
