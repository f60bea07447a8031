"""Data quality checks for the feeds: fetch coverage, failures, and the causes of unmatched windows."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenclock.functions import menus, rules
from kitchenclock.functions.clock import (
    TIME_STRING_LENGTH,
    WEEKDAYS,
    parse_clock,
    weekday_name,
)
from kitchenclock.functions.instants import seconds_between, utc_date
from kitchenclock.functions.payload import flatten_non_null
from kitchenclock.operators.fetches import (
    FEED_LISTING_KEY,
    FEEDS,
    LISTING_KEY,
    join_current_schedules,
    get_fetch_outcomes,
    get_fetch_times,
    is_feed,
    has_listing_key,
    parse_menu_fetches,
    parse_rule_fetches,
    with_listing_key,
)
from kitchenclock.operators.windows import NAME_COLUMNS, all_windows, union_feeds


def feed_health_daily(
    rule_feed: DataFrame,
    menu_feed: DataFrame,
    late_after: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Count stored rows and distinct failed, unnamed and late-arriving fetches per feed and UTC fetch date."""
    return (
        get_fetch_outcomes(rule_feed, menu_feed, "loaded_at")
        .groupBy(
            "feed",
            "fetch_id",
            utc_date(F.col("fetched_at")).alias("fetch_date"),
            "usable",
            has_listing_key().alias("listed"),
            seconds_between(F.col("fetched_at"), F.col("loaded_at")).alias("delay"),
        )
        .count()
        .groupBy("feed", "fetch_date")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("fetches"),
            F.count_if(~F.col("usable")).alias("failed_fetches"),
            F.count_if(~F.col("listed")).alias("unnamed_fetches"),
            F.count_if(F.col("delay") > late_after.total_seconds()).alias(
                "late_fetches"
            ),
            F.floor(F.max("delay")).alias("max_delay_seconds"),
        )
    )


def listing_coverage(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return each listing's state on each feed: 'absent', 'failed' (no usable fetch), 'no_hours' or 'open'."""

    def feed_state(feed: str) -> Column:
        return (
            F.when(F.col(f"{feed}_fetches") == 0, "absent")
            .when(F.col(feed).isNull(), "failed")
            .when(F.size(feed) == 0, "no_hours")
            .otherwise("open")
        )

    fetches = union_feeds(
        *(
            feed.select("fetch_id", *NAME_COLUMNS, "fetched_at")
            for feed in (rule_feed, menu_feed)
        )
    )
    fetch_stats = (
        with_listing_key(fetches.distinct())
        .where(has_listing_key())
        .groupBy(*LISTING_KEY)
        .agg(
            *(F.count_if(is_feed(feed)).alias(f"{feed}_fetches") for feed in FEEDS),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return fetch_stats.join(
        join_current_schedules(rule_feed, menu_feed).hint("merge"),
        list(LISTING_KEY),
        "left",
    ).select(
        *LISTING_KEY,
        *(feed_state(feed).alias(f"{feed}_state") for feed in FEEDS),
        *(f"{feed}_fetches" for feed in FEEDS),
        "first_seen",
        "last_seen",
    )


def stale_listings(
    rule_feed: DataFrame, menu_feed: DataFrame, max_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return listings to refetch: those with no usable fetch within ``max_age`` of the latest row in either feed."""
    latest_fetch_time = (
        get_fetch_times(rule_feed, menu_feed).agg(F.max("fetched_at")).scalar()
    )
    age = F.col("age_seconds")
    return (
        get_fetch_outcomes(rule_feed, menu_feed)
        .where(has_listing_key())
        .groupBy(*FEED_LISTING_KEY)
        .agg(
            F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_usable_at"),
            F.max("fetched_at").alias("last_tried_at"),
        )
        .withColumn(
            "age_seconds", seconds_between(F.col("last_usable_at"), latest_fetch_time)
        )
        .where(age.isNull() | (age > max_age.total_seconds()))
        .select(
            *FEED_LISTING_KEY,
            "last_usable_at",
            F.floor(age / 3600).alias("age_hours"),
            "last_tried_at",
        )
    )


def window_quality_profile(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Count the windows per feed with each data quality issue that prevents a match or distorts the label."""
    open_min = F.col("open_min")
    close_min = F.col("close_min")

    def either_time_matches(predicate: Callable[[Column, Column], Column]) -> Column:
        return predicate(F.col("open_time"), open_min) | predicate(
            F.col("close_time"), close_min
        )

    issues = {
        "null_name": F.col("null_name"),
        "null_day": F.col("day").isNull(),
        "odd_day": ~F.col("day").isin(*WEEKDAYS),
        "null_time": either_time_matches(lambda text, _: text.isNull()),
        "invalid_clock": either_time_matches(
            lambda text, minute: text.isNotNull() & minute.isNull()
        ),
        "unpadded_clock": either_time_matches(
            lambda text, minute: minute.isNotNull()
            & (F.length(text) < TIME_STRING_LENGTH)
        ),
        "overnight": close_min < open_min,
        "equal_times": close_min == open_min,
    }

    def summarize_issue(feed: str, issue: str) -> Column:
        window_count = F.coalesce(
            F.sum(F.when(is_feed(feed) & F.col(issue), F.col("count"))), F.lit(0)
        )
        return F.struct(
            F.lit(feed).alias("feed"),
            F.lit(issue).alias("issue"),
            window_count.alias("windows"),
            F.try_divide(
                window_count, F.sum(F.when(is_feed(feed), F.col("count")))
            ).alias("window_share"),
        )

    has_null_name = F.col("b_name").isNull() | F.col("vb_name").isNull()
    return (
        all_windows(rule_feed, menu_feed)
        .groupBy(
            "feed", has_null_name.alias("null_name"), "day", "open_time", "close_time"
        )
        .count()
        .withColumns(
            {
                "open_min": parse_clock("open_time"),
                "close_min": parse_clock("close_time"),
            }
        )
        .withColumns(issues)
        .agg(
            F.array(
                *(summarize_issue(feed, issue) for feed in FEEDS for issue in issues)
            ).alias("tallies")
        )
        .select(F.inline("tallies"))
    )


def report_fanout(
    rule_feed: DataFrame, menu_feed: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the listings that produce the most report rows, computed from window counts without running the join."""
    rule_count = F.col("rule")
    menu_count = F.col("menu")
    rows_per_day = F.when(
        F.col("day").isNotNull() & (rule_count > 0) & (menu_count > 0),
        rule_count * menu_count,
    ).otherwise(rule_count + menu_count)
    sort_order = (F.desc("report_rows"), *LISTING_KEY)
    return (
        with_listing_key(all_windows(rule_feed, menu_feed))
        .where(has_listing_key())
        .groupBy(*LISTING_KEY, "day")
        .agg(*(F.count_if(is_feed(feed)).alias(feed) for feed in FEEDS))
        .groupBy(*LISTING_KEY)
        .agg(
            *(F.sum(feed).alias(f"{feed}_windows") for feed in FEEDS),
            F.sum(rows_per_day).alias("report_rows"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def _explode_day_entries(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Explode each response that has a listing key into one row per day entry; a response with none keeps one row.

    ``is_window`` is true if the entry is a window in the report, and false for a rule's weekdays after the first.
    """

    def to_day_entries(days: Column, is_window: bool) -> Column:
        return F.transform(
            days,
            lambda day: F.struct(day.alias("day"), F.lit(is_window).alias("is_window")),
        )

    def active_days(block: Column) -> Column:
        return F.transform(
            menus.active_day_indexes(block["daysBitArray"]), weekday_name
        )

    def days_after_first(days: Column) -> Column:
        return F.transform(F.slice(days, 2, F.array_size(days)), rules.day_text)

    rule_entries = F.concat(
        to_day_entries(F.transform("rules", rules.first_day), True),
        to_day_entries(
            flatten_non_null(F.transform("rules.days_of_week", days_after_first)), False
        ),
    )
    menu_entries = to_day_entries(
        F.flatten(F.transform(F.filter("blocks", menus.is_complete), active_days)), True
    )
    return union_feeds(
        parse_rule_fetches(rule_feed).select(
            *LISTING_KEY, "usable", F.inline_outer(rule_entries)
        ),
        parse_menu_fetches(menu_feed).select(
            *LISTING_KEY, "usable", F.inline_outer(menu_entries)
        ),
    ).where(has_listing_key())


def one_sided_days(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return the days on which a listing has windows on only one feed, and why the other feed has none.

    The cause is 'not_listed', 'never_usable', 'later_weekday' (a rule includes the day, but the report only reads a
    rule's first weekday), 'no_hours' (no window on any day) or 'day_closed'.
    """
    day_stats = (
        _explode_day_entries(rule_feed, menu_feed)
        .groupBy(*LISTING_KEY, "day")
        .agg(
            *(
                F.count_if(is_feed(feed) & F.col("is_window")).alias(f"{feed}_windows")
                for feed in FEEDS
            ),
            *(
                F.max(F.when(is_feed(feed), F.col("usable"))).alias(f"{feed}_usable")
                for feed in FEEDS
            ),
            F.bool_or(~F.col("is_window")).alias("named_later"),
        )
    )
    listing_spec = Window.partitionBy(*LISTING_KEY)
    is_rule_missing = F.col("rule_windows") == 0

    def missing_feed_max(suffix: str) -> Column:
        rule_max, menu_max = (
            F.max(f"{feed}_{suffix}").over(listing_spec) for feed in FEEDS
        )
        return F.when(is_rule_missing, rule_max).otherwise(menu_max)

    cause = (
        F.when(missing_feed_max("usable").isNull(), "not_listed")
        .when(~missing_feed_max("usable"), "never_usable")
        .when(is_rule_missing & F.col("named_later"), "later_weekday")
        .when(missing_feed_max("windows") == 0, "no_hours")
        .otherwise("day_closed")
    )
    return (
        day_stats.withColumn("cause", cause)
        .where(
            F.col("day").isNotNull() & (is_rule_missing != (F.col("menu_windows") == 0))
        )
        .select(
            *LISTING_KEY,
            "day",
            F.when(is_rule_missing, "rule").otherwise("menu").alias("missing_feed"),
            (F.col("rule_windows") + F.col("menu_windows")).alias("windows"),
            "cause",
        )
    )
