"""Track changes in published hours over time, using deduplicated usable fetches with fetched_at as the event time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenclock.functions.instants import (
    seconds_between,
    utc_date,
    whole_seconds_between,
)
from kitchenclock.functions.schedule import (
    agreement_status,
    count_missing_windows,
    unpack_window,
)
from kitchenclock.operators.fetches import (
    FEED_LISTING_KEY,
    FEEDS,
    LISTING_KEY,
    get_fetch_times,
    extract_feed_schedules,
    is_feed,
    latest_per_feed_aggs,
)
from kitchenclock.operators.timeline import MERGED_ORDER, Running, Timeline

FETCH_ORDER = ("fetched_at", "fetch_id")


def _fetch_order_key() -> Column:
    """Pack a fetch into a struct that sorts in fetch order."""
    return F.struct(*FETCH_ORDER, "schedule")


def _fetches(rule_feed: DataFrame, menu_feed: DataFrame) -> Timeline:
    return Timeline.of(extract_feed_schedules(rule_feed, menu_feed).distinct())


def _build_version_timeline(rule_feed: DataFrame, menu_feed: DataFrame) -> Timeline:
    """Return the first fetch of each schedule version, with version_no, fetches, valid_to and adjacent schedules."""
    one = F.lit(1)

    def filter_version_starts(fetches: DataFrame) -> DataFrame:
        version_starts = fetches.where(
            ~F.col("schedule").eqNullSafe(F.col("previous.schedule"))
        )
        return version_starts.withColumn("to_end", F.zeroifnull("later_fetches") + 1)

    def select_version_columns(version_starts: DataFrame) -> DataFrame:
        return version_starts.select(
            "slice",
            *FEED_LISTING_KEY,
            *FETCH_ORDER,
            "schedule",
            (F.zeroifnull("earlier_versions") + 1).alias("version_no"),
            (F.col("to_end") - F.zeroifnull("following.to_end")).alias("fetches"),
            F.col("following.fetched_at").alias("valid_to"),
            F.col("previous.schedule").alias("previous_schedule"),
            F.col("following.schedule").alias("next_schedule"),
        )

    return (
        _fetches(rule_feed, menu_feed)
        .scan(
            FEED_LISTING_KEY,
            FETCH_ORDER,
            previous=Running("max", _fetch_order_key(), "before"),
            later_fetches=Running("sum", one, "after"),
        )
        .transform(filter_version_starts)
        .scan(
            FEED_LISTING_KEY,
            FETCH_ORDER,
            following=Running(
                "min", F.struct(*FETCH_ORDER, "schedule", "to_end"), "after"
            ),
            earlier_versions=Running("sum", one, "before"),
        )
        .transform(select_version_columns)
    )


def _with_other_feed_asof(fetches: Timeline) -> Timeline:
    """Add ``other``, the other feed's latest fetch as of each row's timestamp, and ``other_exists`` (at any time).

    Fetches with the same timestamp are included, and they may sort either before or after the row.
    """
    next_fetch_key = F.struct(
        "fetched_at", F.bitwise_not("fetch_id"), _fetch_order_key().alias("fetch")
    )
    running_aggs = {}
    for feed in FEEDS:
        running_aggs[f"{feed}_before"] = Running(
            "max", F.when(is_feed(feed), _fetch_order_key()), "before"
        )
        running_aggs[f"{feed}_after"] = Running(
            "min", F.when(is_feed(feed), next_fetch_key), "after"
        )
    before, after = (
        F.when(is_feed("rule"), F.col(f"menu_{side}")).otherwise(F.col(f"rule_{side}"))
        for side in ("before", "after")
    )
    columns = {
        "other": F.when(
            after["fetched_at"] == F.col("fetched_at"), after["fetch"]
        ).otherwise(before),
        "other_exists": before.isNotNull() | after.isNotNull(),
    }
    scanned = fetches.scan(LISTING_KEY, MERGED_ORDER, **running_aggs)
    return scanned.transform(lambda df: df.withColumns(columns).drop(*running_aggs))


def schedule_versions(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return one row per version (a maximal run of a listing's fetches with equal schedules), windows in ``hours``.

    A schedule that recurs later is a new version. valid_to is the next version's valid_from, or null for the latest.
    """
    versions = _build_version_timeline(rule_feed, menu_feed).rows()
    return versions.select(
        *FEED_LISTING_KEY,
        "version_no",
        F.col("fetch_id").alias("first_fetch_id"),
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        "fetches",
        F.size("schedule").cast("bigint").alias("windows"),
        F.transform("schedule", lambda window: F.struct(*unpack_window(window))).alias(
            "hours"
        ),
    )


def hours_change_log(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return every window that was 'added' or 'removed' between two consecutive fetches of a listing."""
    changes = F.create_map(
        F.lit("added"),
        F.array_except("schedule", "previous.schedule"),
        F.lit("removed"),
        F.array_except("previous.schedule", "schedule"),
    )
    return (
        _fetches(rule_feed, menu_feed)
        .scan(
            FEED_LISTING_KEY,
            FETCH_ORDER,
            previous=Running("max", _fetch_order_key(), "before"),
        )
        .rows()
        .where(F.col("schedule") != F.col("previous.schedule"))
        .select("*", F.explode(changes).alias("change_type", "windows"))
        .select("*", F.explode("windows").alias("window"))
        .select(
            *FEED_LISTING_KEY,
            "fetch_id",
            F.col("fetched_at").alias("changed_at"),
            "change_type",
            *unpack_window("window"),
        )
    )


def as_of_comparison(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Compare every fetch with the other platform's latest schedule as of that timestamp, with no staleness limit."""
    fetches = _with_other_feed_asof(_fetches(rule_feed, menu_feed)).rows()
    return fetches.select(
        "feed",
        "fetch_id",
        *LISTING_KEY,
        F.col("other.fetch_id").alias("other_fetch_id"),
        whole_seconds_between(F.col("other.fetched_at"), F.col("fetched_at")).alias(
            "age_seconds"
        ),
        count_missing_windows(F.col("schedule"), F.col("other.schedule")).alias(
            "extra_windows"
        ),
        count_missing_windows(F.col("other.schedule"), F.col("schedule")).alias(
            "missing_windows"
        ),
    )


def mismatch_episodes(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return the maximal periods in which a listing's schedules differed between feeds, and which feed began each."""
    previous = {feed: F.col(f"{feed}_before.schedule") for feed in FEEDS}
    current = {
        feed: F.coalesce(F.col(f"{feed}.schedule"), previous[feed]) for feed in FEEDS
    }
    was_mismatched, is_mismatched = (
        F.coalesce(state["rule"] != state["menu"], F.lit(False))
        for state in (previous, current)
    )
    opened_by = (
        F.when(current["menu"].eqNullSafe(previous["menu"]), "rule")
        .when(current["rule"].eqNullSafe(previous["rule"]), "menu")
        .otherwise("both")
    )

    def filter_transitions(events: DataFrame) -> DataFrame:
        transitions = events.where(was_mismatched != is_mismatched)
        return transitions.select(
            "slice",
            *LISTING_KEY,
            "fetched_at",
            F.when(is_mismatched, opened_by).alias("opened_by"),
        )

    events = (
        extract_feed_schedules(rule_feed, menu_feed)
        .groupBy(*LISTING_KEY, "fetched_at")
        .agg(*latest_per_feed_aggs())
    )
    return (
        Timeline.of(events, ["fetched_at"])
        .scan(
            LISTING_KEY,
            ["fetched_at"],
            **{
                f"{feed}_before": Running("max", F.col(feed), "before")
                for feed in FEEDS
            },
        )
        .transform(filter_transitions)
        .scan(
            LISTING_KEY,
            ["fetched_at"],
            ended_at=Running("min", F.col("fetched_at"), "after"),
        )
        .rows()
        .where(F.col("opened_by").isNotNull())
        .select(
            *LISTING_KEY,
            F.col("fetched_at").alias("started_at"),
            "ended_at",
            "opened_by",
        )
    )


def daily_agreement_trend(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Count the listings that agree, disagree or are known on only one feed as of the end of each UTC date.

    Fetches are aggregated to one row per listing and date, and only status changes are summed. The partitions of both
    window specs therefore hold at most one row per date.
    """
    statuses = {
        "agreeing": "agree",
        "disagreeing": "differ",
        "rule_only": "rule_only",
        "menu_only": "menu_only",
    }
    listing_window_spec = Window.partitionBy(*LISTING_KEY).orderBy("report_date")
    forward_filled_schedules = (
        F.last(f"{feed}.schedule", ignorenulls=True).over(listing_window_spec)
        for feed in FEEDS
    )
    changes = (
        extract_feed_schedules(rule_feed, menu_feed)
        .groupBy(*LISTING_KEY, utc_date(F.col("fetched_at")).alias("report_date"))
        .agg(*latest_per_feed_aggs())
        .withColumn("status", agreement_status(*forward_filled_schedules))
        .select(
            "report_date",
            "status",
            F.lag("status").over(listing_window_spec).alias("previous"),
        )
    )
    dates = F.sequence(utc_date(F.min("fetched_at")), utc_date(F.max("fetched_at")))
    date_range = get_fetch_times(rule_feed, menu_feed).agg(dates.alias("dates"))
    date_spine = date_range.select(F.explode("dates").alias("report_date"))
    net_changes = [
        (
            F.count_if(F.col("status") == status)
            - F.count_if(F.col("previous") == status)
        ).alias(name)
        for name, status in statuses.items()
    ]
    return (
        changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("report_date")
        .agg(*net_changes)
        .select(
            "report_date",
            *(
                F.sum(name).over(Window.orderBy("report_date")).alias(name)
                for name in statuses
            ),
        )
    )


def change_propagation_lag(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Classify each change of hours by whether the other platform had it 'already', 'followed' (with lag) or did not.

    A version follows its counterpart if it starts later with the same schedule. Each follower emits an extra row keyed
    by the version it follows, so a group-by matches them without searching the other feed's fetches.
    """
    same_hours = F.col("schedule") == F.col("other.schedule")

    def with_followed_at(versions: DataFrame) -> DataFrame:
        def build_version_ref(
            feed: Column, fetch_id_column: str, is_own: bool
        ) -> Column:
            return F.struct(
                feed.alias("about_feed"),
                F.col(fetch_id_column).alias("about_fetch"),
                F.lit(is_own).alias("own"),
            )

        is_follower = same_hours & (F.col("other.fetched_at") < F.col("fetched_at"))
        other_feed = F.when(is_feed("rule"), "menu").otherwise("rule")
        version_refs = F.array(
            build_version_ref(F.col("feed"), "fetch_id", True),
            build_version_ref(other_feed, "other.fetch_id", False),
        )
        details = F.struct(
            "version_no", "fetched_at", "other_exists", same_hours.alias("already")
        )
        return (
            versions.select("*", F.inline(version_refs))
            .where(F.col("own") | is_follower)
            .groupBy("about_feed", *LISTING_KEY, "about_fetch")
            .agg(
                F.max(F.when(F.col("own"), details)).alias("version"),
                F.min(F.when(~F.col("own"), F.col("fetched_at"))).alias("followed_at"),
            )
            .select(
                F.col("about_feed").alias("feed"),
                *LISTING_KEY,
                "version.*",
                "followed_at",
            )
        )

    outcome = (
        F.when(~F.col("other_exists"), "not_listed")
        .when(F.col("already"), "already")
        .when(F.col("followed_at").isNotNull(), "followed")
        .otherwise("not_followed")
    )
    lag = F.when(
        outcome == "followed",
        whole_seconds_between(F.col("fetched_at"), F.col("followed_at")),
    )
    return (
        _with_other_feed_asof(_build_version_timeline(rule_feed, menu_feed))
        .rows()
        .transform(with_followed_at)
        .where("version_no > 1")
        .select(
            *FEED_LISTING_KEY,
            "version_no",
            F.col("fetched_at").alias("changed_at"),
            outcome.alias("outcome"),
            lag.alias("lag_seconds"),
        )
    )


def flapping_listings(
    rule_feed: DataFrame, menu_feed: DataFrame, within: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Return the listings with a flap: a short-lived version that was reverted to the previous schedule."""
    is_short_lived = (
        seconds_between(F.col("fetched_at"), F.col("valid_to"))
        <= within.total_seconds()
    )
    flapped_at = F.when(
        is_short_lived & (F.col("previous_schedule") == F.col("next_schedule")),
        F.col("fetched_at"),
    )
    flap_count = F.count(flapped_at).alias("flaps")
    flap_time_range = F.min(flapped_at).alias("first_flap_at"), F.max(flapped_at).alias(
        "last_flap_at"
    )
    versions_by_listing = (
        _build_version_timeline(rule_feed, menu_feed).rows().groupBy(*FEED_LISTING_KEY)
    )
    return versions_by_listing.agg(
        F.count("*").alias("versions"), flap_count, *flap_time_range
    ).where("flaps > 0")
