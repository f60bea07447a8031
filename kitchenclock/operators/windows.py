"""Flatten responses into opening windows: rows with a weekday, an opening time and a closing time.

Windows are returned as published. Unless a function says otherwise, nothing is validated or deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions import menus, rules
from kitchenclock.functions.clock import clock_columns, weekday_name
from kitchenclock.functions.payload import Document, is_truthy, parse_json_column
from kitchenclock.functions.sql import register_functions
from kitchenclock.sources.inputs import REQUIRED_FEED_COLUMNS, require_columns

NAME_COLUMNS = ("b_name", "vb_name")


def parse_responses(feed: DataFrame) -> tuple[DataFrame, Document]:
    """Validate a feed's required columns and parse its JSON responses, unless they are already parsed."""
    require_columns(feed, REQUIRED_FEED_COLUMNS, "a feed")
    return parse_json_column(feed, "response")


def store_identity_columns(feed_name: str) -> list[Column]:
    """Return the kitchen slug and restaurant name, aliased to the report's column names for 'rule' or 'menu'."""
    return [
        F.col("b_name").alias(f"{feed_name}_slug"),
        F.col("vb_name").alias("virtual_restaurant_name"),
    ]


def unnest_rules(
    rule_feed: DataFrame, *keep_columns: str, catalog: str = rules.DEFAULT_CATALOG
) -> DataFrame:
    """Explode one catalog to a row per ``rule``, with ``keep_columns``. Responses without rules are dropped."""
    parsed, response = parse_responses(rule_feed)
    return parsed.select(
        *keep_columns, F.explode(rules.schedule_rules(response, catalog)).alias("rule")
    )


def unnest_blocks(menu_feed: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode to a row per hour ``block``, with ``keep_columns``. Matches ``menus.hour_blocks``, with full codegen."""
    parsed, response = parse_responses(menu_feed)
    return (
        parsed.select(
            *keep_columns, F.explode(menus.extract_menus(response)).alias("menu")
        )
        .select(*keep_columns, F.explode("menu.sections").alias("section"))
        .select(*keep_columns, F.explode("section.regularHours").alias("block"))
    )


def expand_day_flags(blocks: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns``, day, open_time and close_time for each truthy day flag of each complete ``block``."""
    return (
        blocks.where(menus.is_complete("block"))
        .select(
            *keep_columns,
            *clock_columns("block.startTime", "block.endTime"),
            "block.daysBitArray",
        )
        .select("*", F.posexplode("daysBitArray").alias("position", "flag"))
        .where(is_truthy("flag"))
        .select(
            *keep_columns,
            weekday_name("position").alias("day"),
            "open_time",
            "close_time",
        )
    )


def rename_to_report_columns(windows: DataFrame, feed_name: str) -> DataFrame:
    """Rename the columns of flattened windows to the report's column names for the given feed."""
    return windows.select(
        *store_identity_columns(feed_name),
        "day",
        F.col("open_time").alias(f"{feed_name}_open_time"),
        F.col("close_time").alias(f"{feed_name}_close_time"),
    )


def rule_windows(
    rule_feed: DataFrame, catalog: str = rules.DEFAULT_CATALOG
) -> DataFrame:
    """Return b_name, vb_name, day, open_time and close_time for every rule in one catalog."""
    return unnest_rules(rule_feed, *NAME_COLUMNS, catalog=catalog).select(
        *NAME_COLUMNS, *rules.window_columns("rule")
    )


def menu_windows(menu_feed: DataFrame) -> DataFrame:
    """Return b_name, vb_name, day, open_time and close_time for every hour block and active weekday."""
    return expand_day_flags(unnest_blocks(menu_feed, *NAME_COLUMNS), *NAME_COLUMNS)


def rule_feed_hours(
    rule_feed: DataFrame, catalog: str = rules.DEFAULT_CATALOG
) -> DataFrame:
    """Return the rule side of the report. Rules without a parseable day or time are kept, with nulls."""
    return rename_to_report_columns(rule_windows(rule_feed, catalog), "rule")


def menu_feed_hours(menu_feed: DataFrame) -> DataFrame:
    """Return the menu side of the report. Blocks missing a time are skipped; flags past the seventh get a null day."""
    return rename_to_report_columns(menu_windows(menu_feed), "menu")


def union_feeds(rule_rows: DataFrame, menu_rows: DataFrame) -> DataFrame:
    """Union rule and menu rows that share a schema, adding a leading ``feed`` column."""
    return rule_rows.select(F.lit("rule").alias("feed"), "*").unionByName(
        menu_rows.select(F.lit("menu").alias("feed"), "*")
    )


def all_windows(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return the report's input windows from both feeds."""
    return union_feeds(rule_windows(rule_feed), menu_windows(menu_feed))


def rule_hours_all_catalogs(rule_feed: DataFrame) -> DataFrame:
    """Flatten each distinct fetch to one row per catalog, rule and weekday, with their array positions.

    A rule with no weekdays keeps one row. Fetches are deduplicated before their rules are exploded.
    """
    parsed, response = parse_responses(rule_feed)
    fetch_columns = ("fetch_id", *NAME_COLUMNS)
    return (
        parsed.select(*fetch_columns, rules.catalogs(response).alias("catalogs"))
        .dropDuplicates(["fetch_id"])
        .select(*fetch_columns, F.explode("catalogs").alias("catalog", "content"))
        .select("*", F.posexplode("content.schedule_rules").alias("rule_no", "rule"))
        .select("*", *clock_columns("rule.from", "rule.to"))
        .select("*", F.posexplode_outer("rule.days_of_week").alias("day_no", "day"))
        .select(
            *fetch_columns,
            "catalog",
            "rule_no",
            F.coalesce("day_no", F.lit(0)).alias("day_no"),
            rules.day_text(F.col("day")).alias("day"),
            "open_time",
            "close_time",
        )
    )


def apply_regular_hours(menu_feed: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Apply the SQL function ``regular_hours`` to every response and explode the resulting array, adding its size.

    With ``keep_empty``, a response without windows keeps one row.
    """
    register_functions(menu_feed.sparkSession)
    window_arrays = menu_feed.selectExpr(
        "fetch_id", "regular_hours(response) AS windows"
    )
    exploded = window_arrays.select(
        "fetch_id",
        F.size("windows").alias("window_count"),
        F.posexplode_outer("windows"),
    )
    return (exploded if keep_empty else exploded.where("pos IS NOT NULL")).select(
        "fetch_id", "window_count", "col.*"
    )
