"""Individual steps of the main report, each run on the full feeds, for debugging unexpected rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions import clock, labels, menus, rules
from kitchenclock.functions.payload import flatten_non_null, scalar_text
from kitchenclock.operators import reconcile, report, windows
from kitchenclock.operators.fetches import FEEDS, parse_menu_fetches, parse_rule_fetches
from kitchenclock.sources.inputs import preview, read_feed, read_feeds


def _scan(feed_df: DataFrame) -> DataFrame:
    parsed_df, response = windows.parse_responses(feed_df)
    return parsed_df.select(*feed_df.columns, response.is_parsed().alias("is_json"))


def scan_rule_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule feed rows, flagging whether each response is valid JSON."""
    return _scan(read_feed(spark, data_dir, "rule"))


def scan_menu_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all menu feed rows, flagging whether each response is valid JSON."""
    return _scan(read_feed(spark, data_dir, "menu"))


def preview_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of up to 1000 raw rows from each feed."""
    return windows.union_feeds(*map(preview, read_feeds(spark, data_dir)))


def project_store_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slug and restaurant name that identify each feed row in the report."""
    feed_dfs = (
        read_feed(spark, data_dir, feed).select(
            "fetch_id", *windows.store_identity_columns(feed)
        )
        for feed in FEEDS
    )
    return windows.union_feeds(
        *(df.toDF("fetch_id", "slug", "virtual_restaurant_name") for df in feed_dfs)
    )


def _load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.unnest_rules(read_feed(spark, data_dir, "rule"), "fetch_id")


def _rule_time_columns() -> list[Column]:
    return [
        scalar_text(F.col("rule.from")).alias("start_time"),
        scalar_text(F.col("rule.to")).alias("end_time"),
    ]


def json_extract_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of delivery rules in each rule response, or null if it has no rules array."""
    return parse_rule_fetches(read_feed(spark, data_dir, "rule")).select(
        "fetch_id", F.array_size("rules").alias("rules")
    )


def unnest_schedule_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivery rule, with a flag for whether it is a JSON object and its weekday count."""
    return _load_rules(spark, data_dir).select(
        "fetch_id",
        F.col("rule").isNotNull().alias("is_object"),
        F.array_size("rule.days_of_week").alias("days"),
    )


def json_extract_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the untruncated start and end times of each delivery rule."""
    return _load_rules(spark, data_dir).select("fetch_id", *_rule_time_columns())


def json_first_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first weekday of each delivery rule, which is the only one the report uses."""
    return _load_rules(spark, data_dir).select(
        "fetch_id", rules.first_day(F.col("rule")).alias("day")
    )


def _load_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.unnest_blocks(read_feed(spark, data_dir, "menu"), "fetch_id")


def _load_complete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_blocks(spark, data_dir).where(menus.is_complete("block"))


def _select_block_fields(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.select(
        "fetch_id",
        scalar_text(F.col("block.startTime")).alias("start_time"),
        scalar_text(F.col("block.endTime")).alias("end_time"),
        F.array_size("block.daysBitArray").alias("flags"),
    )


def menu_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per menu in each response, regardless of its map key, with its section count."""
    parsed_df, response = windows.parse_responses(read_feed(spark, data_dir, "menu"))
    menus_df = parsed_df.select(
        "fetch_id", F.explode(menus.extract_menus(response)).alias("menu")
    )
    return menus_df.select("fetch_id", F.array_size("menu.sections").alias("sections"))


def filter_present_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sections and hour blocks in each response that has menus, skipping missing containers."""
    parsed_df, response = windows.parse_responses(read_feed(spark, data_dir, "menu"))
    return parsed_df.where(menus.is_usable(response)).select(
        "fetch_id",
        F.size(flatten_non_null(menus.extract_menus(response)["sections"])).alias(
            "sections"
        ),
        F.size(menus.hour_blocks(response)).alias("blocks"),
    )


def flatten_hour_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hour block in the menu feed, with its untruncated times and day flag count."""
    return _select_block_fields(_load_blocks(spark, data_dir))


def filter_complete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour blocks that have a start time, an end time and an array of day flags."""
    return _select_block_fields(_load_complete_blocks(spark, data_dir))


def filter_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of every truthy day flag in the complete blocks."""
    day_indexes = menus.active_day_indexes(F.col("block.daysBitArray"))
    return _load_complete_blocks(spark, data_dir).select(
        "fetch_id", F.explode(day_indexes).alias("flag_no")
    )


def weekday_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each day flag index to its weekday and count how often the flag is set."""
    grouped = filter_active_days(spark, data_dir).groupBy("flag_no")
    return grouped.agg(
        clock.weekday_name("flag_no").alias("day"), F.count("*").alias("windows")
    )


def expand_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menu windows with their source fetch IDs."""
    return windows.expand_day_flags(_load_blocks(spark, data_dir), "fetch_id")


def unnest_menu_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each menu response's windows into rows, keeping the fetch ID and name columns."""
    fetches_df = parse_menu_fetches(read_feed(spark, data_dir, "menu"))
    return fetches_df.select(
        "fetch_id", *windows.NAME_COLUMNS, F.inline(menus.windows("blocks"))
    )


def project_window_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the weekday and untruncated times of each entry returned by the SQL function regular_hours."""
    entries_df = windows.apply_regular_hours(
        read_feed(spark, data_dir, "menu"), keep_empty=False
    )
    return entries_df.select("fetch_id", "day", "start_time", "end_time")


def lower_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows per feed, original name and its join keys (lowercased name and weekday)."""
    windows_df = windows.all_windows(*read_feeds(spark, data_dir))
    grouped = windows_df.groupBy(
        "feed", "vb_name", F.lower("vb_name").alias("brand"), "day"
    )
    return grouped.agg(F.count("*").alias("windows"))


def truncate_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time string in a rule or complete block, with its five-character truncation and its count."""
    blocks_df = filter_complete_blocks(spark, data_dir).drop("flags")
    entries_df = windows.union_feeds(json_extract_scalar(spark, data_dir), blocks_df)
    return (
        entries_df.select(
            "feed", F.explode(F.array("start_time", "end_time")).alias("time_text")
        )
        .groupBy("feed", "time_text")
        .agg(
            clock.truncate_time(F.col("time_text")).alias("clock_text"),
            F.count("*").alias("uses"),
        )
    )


def parse_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each truncated time string into minutes since midnight, or null if it is invalid."""
    grouped = truncate_clock(spark, data_dir).groupBy("clock_text")
    return grouped.agg(
        clock.parse_clock("clock_text").alias("minutes"), F.sum("uses").alias("uses")
    )


def _load_feed_hours(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feeds = read_feeds(spark, data_dir)
    return windows.rule_feed_hours(feeds.rule), windows.menu_feed_hours(feeds.menu)


def _load_joined_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.join_windows(
        *map(reconcile.count_windows, _load_feed_hours(spark, data_dir))
    )


def join_hours_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct window pairs with the keys from both sides of the join, to show which side is missing."""
    key_columns = [
        column
        for feed in FEEDS
        for column in (
            F.col(f"{feed}_slug"),
            F.col(f"{feed}.virtual_restaurant_name").alias(f"{feed}_name"),
            F.col(f"{feed}.day").alias(f"{feed}_day"),
        )
    ]
    return _load_joined_windows(spark, data_dir).select(
        *key_columns, *reconcile.TIME_COLUMNS, reconcile.joined_row_count()
    )


def coalesce_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows per coalesced key (slugs, name and weekday)."""
    grouped = _load_joined_windows(spark, data_dir).groupBy(
        *reconcile.coalesced_key_columns()
    )
    return grouped.agg(F.sum(reconcile.joined_row_count()).alias("report_rows"))


def _aggregate_by_compared_times(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    """Count report rows per combination of the four time columns, then add the given columns."""
    grouped = report.counted_report(*read_feeds(spark, data_dir)).groupBy(
        *reconcile.TIME_COLUMNS
    )
    return grouped.agg(F.sum("copies").alias("report_rows")).withColumns(columns)


def _rule_and_menu_times() -> tuple[labels.Times, labels.Times]:
    return labels.Times.of("rule"), labels.Times.of("menu")


def hours_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether both the opening and closing times match, for each combination of times."""
    return _aggregate_by_compared_times(
        spark, data_dir, hours_equal=labels.hours_equal(*_rule_and_menu_times())
    )


def hours_differ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the opening or closing time differs, for each combination of times."""
    return _aggregate_by_compared_times(
        spark, data_dir, hours_differ=labels.hours_differ(*_rule_and_menu_times())
    )


def hours_within_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether both the opening and closing times match within five minutes, for each combination of times."""
    return _aggregate_by_compared_times(
        spark,
        data_dir,
        within_tolerance=labels.hours_within_tolerance(*_rule_and_menu_times()),
    )


def classify_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each combination of compared times."""
    return _aggregate_by_compared_times(
        spark, data_dir, is_out_of_range=labels.classify_hours(*_rule_and_menu_times())
    )


def clock_diff_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opening and closing differences (rule minus menu) in minutes, for each combination of times."""
    open_diff, close_diff = map(clock.clock_diff_minutes, *_rule_and_menu_times())
    return _aggregate_by_compared_times(
        spark, data_dir, open_diff=open_diff, close_diff=close_diff
    )


def clock_gap_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opening and closing gaps between platforms in minutes, for each combination of times."""
    open_gap, close_gap = map(clock.clock_gap_minutes, *_rule_and_menu_times())
    return _aggregate_by_compared_times(
        spark, data_dir, open_gap=open_gap, close_gap=close_gap
    )


def reconcile_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the main report, skipping the cost of the sort."""
    return reconcile.reconcile_hours(*_load_feed_hours(spark, data_dir))


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report deduplicated and sorted, with an occurrence count for each row."""
    return reconcile.deduplicate_report(
        report.counted_report(*read_feeds(spark, data_dir))
    ).orderBy(*reconcile.REPORT_ORDER)
