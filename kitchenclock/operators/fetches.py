"""Parse responses and project only the fields needed downstream, before any shuffle.

A *listing* is a kitchen's slug with a lower-cased brand name. A *fetch* is one fetch_id of one feed; it is *usable* if
the platform responded with hours data, and has *failed* otherwise. *Fetch order* is by fetched_at, then fetch_id. A
listing's *current* schedule on a feed is that of its latest usable fetch on that feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions import menus, rules
from kitchenclock.functions.aggregates import latest_fetch_struct
from kitchenclock.functions.evaluation import with_column_evaluated_once
from kitchenclock.functions.schedule import agreement_status
from kitchenclock.operators.windows import NAME_COLUMNS, parse_responses, union_feeds

FEEDS = ("rule", "menu")
FETCH_KEY = ["feed", "fetch_id"]
LISTING_KEY = ("slug", "brand")
FEED_LISTING_KEY = ("feed", *LISTING_KEY)


def with_listing_key(feed: DataFrame) -> DataFrame:
    """Add the slug and brand columns, derived from b_name and vb_name."""
    return feed.withColumns({"slug": F.col("b_name"), "brand": F.lower("vb_name")})


def has_listing_key() -> Column:
    """Check that both slug and brand are non-null."""
    return F.col("slug").isNotNull() & F.col("brand").isNotNull()


def is_feed(feed: str) -> Column:
    return F.col("feed") == feed


def parse_rule_fetches(rule_feed: DataFrame) -> DataFrame:
    """Parse the rule feed, adding slug, brand, usable, the default catalog's ``rules`` and all ``catalogs``."""
    parsed, response = parse_responses(with_listing_key(rule_feed))
    payload_columns = {
        "rules": rules.schedule_rules(response),
        "catalogs": rules.catalogs(response),
    }
    return parsed.withColumns({"usable": rules.is_usable(response), **payload_columns})


def parse_menu_fetches(menu_feed: DataFrame) -> DataFrame:
    """Parse the menu feed, adding slug, brand, usable and the hour ``blocks``."""
    parsed, response = parse_responses(with_listing_key(menu_feed))
    return parsed.withColumns(
        {"usable": menus.is_usable(response), "blocks": menus.hour_blocks(response)}
    )


def extract_rule_schedules(rule_feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return fetch_id, slug, brand, fetched_at, schedule and extra columns for usable rule rows with a listing key."""
    return _extract_schedules(
        parse_rule_fetches(rule_feed), rules.schedule("rules"), extra_columns
    )


def menu_schedules(menu_feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return fetch_id, slug, brand, fetched_at, schedule and extra columns for usable menu rows with a listing key."""
    return _extract_schedules(
        parse_menu_fetches(menu_feed), menus.schedule("blocks"), extra_columns
    )


def _extract_schedules(
    fetches: DataFrame, schedule: Column, extra_columns: tuple[str, ...]
) -> DataFrame:
    usable = fetches.where(has_listing_key() & F.col("usable"))
    return with_column_evaluated_once(usable, "schedule", schedule).select(
        "fetch_id", *LISTING_KEY, "fetched_at", "schedule", *extra_columns
    )


def extract_feed_schedules(
    rule_feed: DataFrame, menu_feed: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the schedule of each usable row with a listing key in both feeds. Fetches are not deduplicated."""
    return union_feeds(
        extract_rule_schedules(rule_feed, *extra_columns),
        menu_schedules(menu_feed, *extra_columns),
    )


def extract_feed_windows(
    rule_feed: DataFrame, menu_feed: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return feed, the name columns, extra columns and the raw ``windows`` array for every row of both feeds."""
    return union_feeds(
        parse_rule_fetches(rule_feed).select(
            *NAME_COLUMNS, *extra_columns, rules.windows("rules").alias("windows")
        ),
        parse_menu_fetches(menu_feed).select(
            *NAME_COLUMNS, *extra_columns, menus.windows("blocks").alias("windows")
        ),
    )


def get_fetch_outcomes(
    rule_feed: DataFrame, menu_feed: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return feed, fetch_id, slug, brand, fetched_at, usable and extra feed columns for every row of both feeds."""
    columns = ("fetch_id", *LISTING_KEY, "fetched_at", "usable", *extra_columns)
    return union_feeds(
        parse_rule_fetches(rule_feed).select(*columns),
        parse_menu_fetches(menu_feed).select(*columns),
    )


def get_fetch_times(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return fetched_at for every row of both feeds, without reading the response payloads."""
    return rule_feed.select("fetched_at").unionByName(menu_feed.select("fetched_at"))


def get_latest_fetches(fetches: DataFrame, *payload_columns: str) -> DataFrame:
    """Return slug, brand, fetched_at, fetch_id and the payload of each listing's latest usable fetch in one feed."""
    usable = fetches.where(has_listing_key() & F.col("usable"))
    return (
        usable.groupBy(*LISTING_KEY)
        .agg(latest_fetch_struct(*payload_columns).alias("last"))
        .select(*LISTING_KEY, "last.*")
    )


def get_latest_schedules(schedules: DataFrame, *keys: str) -> DataFrame:
    """Return the keys, fetched_at, fetch_id and schedule of the latest fetch in each group."""
    return (
        schedules.groupBy(*keys)
        .agg(latest_fetch_struct("schedule").alias("last"))
        .select(*keys, "last.*")
    )


def get_current_rule_schedules(rule_feed: DataFrame) -> DataFrame:
    """Return slug, brand, fetched_at, fetch_id and schedule, converting only the latest usable fetch's rules."""
    latest = get_latest_fetches(parse_rule_fetches(rule_feed), "rules")
    return with_column_evaluated_once(latest, "schedule", rules.schedule("rules")).drop(
        "rules"
    )


def get_current_menu_schedules(menu_feed: DataFrame) -> DataFrame:
    """Return slug, brand, fetched_at, fetch_id and schedule, converting only the latest usable fetch's blocks."""
    latest = get_latest_fetches(parse_menu_fetches(menu_feed), "blocks")
    return with_column_evaluated_once(
        latest, "schedule", menus.schedule("blocks")
    ).drop("blocks")


def get_current_schedules(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return one row per feed and listing that has a current schedule."""
    return union_feeds(
        get_current_rule_schedules(rule_feed), get_current_menu_schedules(menu_feed)
    )


def latest_per_feed_aggs() -> list[Column]:
    """Build aggregates ``rule`` and ``menu``: (fetched_at, fetch_id, schedule) of the feed's latest fetch, or null."""
    return [
        latest_fetch_struct("schedule", where=is_feed(feed)).alias(feed)
        for feed in FEEDS
    ]


def status_columns() -> list[Column]:
    """Return the rule_fetch_id, menu_fetch_id and status columns for rows aggregated with ``latest_per_feed_aggs``."""
    return [
        F.col("rule.fetch_id").alias("rule_fetch_id"),
        F.col("menu.fetch_id").alias("menu_fetch_id"),
        agreement_status(F.col("rule.schedule"), F.col("menu.schedule")).alias(
            "status"
        ),
    ]


def join_current_schedules(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return one row per listing with its current ``rule`` and ``menu`` schedules, null where missing.

    Each feed is shuffled once, and the join reuses that partitioning. Comparing the platforms then needs no shuffle.
    """
    current_rules = get_current_rule_schedules(rule_feed).select(
        *LISTING_KEY, F.col("schedule").alias("rule")
    )
    current_menus = get_current_menu_schedules(menu_feed).select(
        *LISTING_KEY, F.col("schedule").alias("menu")
    )
    return current_rules.join(
        current_menus.hint("merge"), list(LISTING_KEY), "full_outer"
    )


def filter_on_both_feeds(pairs: DataFrame) -> DataFrame:
    """Keep the ``join_current_schedules`` rows that have a schedule, even an empty one, on both feeds."""
    return pairs.where(F.col("rule").isNotNull() & F.col("menu").isNotNull())


def unpivot_feeds(rule_value: Column, menu_value: Column) -> Column:
    """Explode into one row per feed, with two columns: the feed's name and its value."""
    return F.explode(F.create_map(F.lit("rule"), rule_value, F.lit("menu"), menu_value))
