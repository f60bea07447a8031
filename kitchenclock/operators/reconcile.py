"""Joining and labelling the windows of the two platforms.

A listing fetched m times on one platform and n times on the other fans out to m x n report rows per weekday, nearly all
of them duplicates. Windows are therefore pre-aggregated into counts, so the join runs on distinct windows, whose number
does not grow with polling. The result is the *counted report*: the report's columns plus ``copies``. Summaries read it
directly; only ``expand_copies`` explodes it into individual rows, after the last shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions.aggregates import sum_where
from kitchenclock.functions.labels import (
    DEFAULT_TOLERANCE_MINUTES,
    IN_RANGE,
    OUT_OF_RANGE,
    UNKNOWN,
    Times,
    classify_hours,
    within_tolerance_label,
)
from kitchenclock.session import get_shuffle_partitions

TIME_COLUMNS = (
    "rule_open_time",
    "rule_close_time",
    "menu_open_time",
    "menu_close_time",
)
REPORT_COLUMNS = (
    "rule_slug",
    "virtual_restaurant_name",
    "menu_slug",
    "day",
    *TIME_COLUMNS,
    "is_out_of_range",
)
REPORT_ORDER = ("virtual_restaurant_name", "day")
REPORT_SCHEMA = ", ".join(f"{column} string" for column in REPORT_COLUMNS)
COUNTED_REPORT_SCHEMA = f"{REPORT_SCHEMA}, copies bigint"

# Rows with many copies are split into chunks of this size and spread across partitions to avoid skew.
MAX_COPIES_PER_CHUNK = 50_000

# The sort balances partitions by row count, so cap the copies per input row to keep the expanded output balanced.
MAX_COPIES_PER_SORTED_ROW = 64


def count_windows(hours: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``."""
    return hours.groupBy(*hours.columns).agg(F.count("*").alias("copies"))


def join_windows(rule_counts: DataFrame, menu_counts: DataFrame) -> DataFrame:
    """Full outer join the window counts of both feeds, aliased ``rule`` and ``menu``.

    Slugs match exactly; names and weekdays match case-insensitively. Join keys are not trimmed and nulls never match.
    """
    # Precompute the join keys; inlined in the condition, they would be re-evaluated for each comparison in the sort.
    join_keys = {
        "name_key": F.lower("virtual_restaurant_name"),
        "day_key": F.lower("day"),
    }
    rule_df = rule_counts.withColumns(join_keys).alias("rule")
    menu_df = menu_counts.withColumns(join_keys).alias("menu")
    join_condition = [
        F.col("rule_slug") == F.col("menu_slug"),
        *(F.col(f"rule.{key}") == F.col(f"menu.{key}") for key in join_keys),
    ]
    return rule_df.join(menu_df, join_condition, "full_outer").drop(*join_keys)


def coalesced_key_columns() -> list[Column]:
    """Return the report's slug, name and day columns for ``join_windows`` rows, preferring the rule side's values."""
    slug = F.coalesce("rule_slug", "menu_slug")
    return [
        slug.alias("rule_slug"),
        F.coalesce(
            "rule.virtual_restaurant_name", "menu.virtual_restaurant_name"
        ).alias("virtual_restaurant_name"),
        slug.alias("menu_slug"),
        F.coalesce("rule.day", "menu.day").alias("day"),
    ]


def joined_row_count() -> Column:
    """Return the number of report rows that a ``join_windows`` row represents."""
    return (
        F.coalesce("rule.copies", F.lit(1)) * F.coalesce("menu.copies", F.lit(1))
    ).alias("copies")


def reconcile_counts(
    rule_counts: DataFrame,
    menu_counts: DataFrame,
    tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES,
) -> DataFrame:
    """Build the counted report from two tables of window counts. The result may still contain duplicate rows."""
    label = classify_hours(Times.of("rule"), Times.of("menu"), tolerance_minutes)
    return join_windows(rule_counts, menu_counts).select(
        *coalesced_key_columns(),
        *TIME_COLUMNS,
        label.alias("is_out_of_range"),
        joined_row_count(),
    )


def reconcile_stacked_counts(
    window_counts: DataFrame, tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES
) -> DataFrame:
    """Apply ``reconcile_counts`` to a single table holding the stored window counts of both feeds.

    Expects the columns feed, b_name, vb_name, day, open_time, close_time and copies.
    """

    def select_feed_counts(feed: str) -> DataFrame:
        counts = window_counts.where(F.col("feed") == feed)
        return counts.select(
            "b_name", "vb_name", "day", "open_time", "close_time", "copies"
        ).toDF(
            f"{feed}_slug",
            "virtual_restaurant_name",
            "day",
            f"{feed}_open_time",
            f"{feed}_close_time",
            "copies",
        )

    return reconcile_counts(
        select_feed_counts("rule"), select_feed_counts("menu"), tolerance_minutes
    )


def deduplicate_report(counted_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate the counted report, summing ``copies`` and keeping ``extra_columns`` derived from the report row."""
    return counted_df.groupBy(*extra_columns, *REPORT_COLUMNS).agg(
        F.sum("copies").alias("copies")
    )


def listing_key_columns() -> list[Column]:
    """Return the slug and brand columns of a report row."""
    return [
        F.col("rule_slug").alias("slug"),
        F.lower("virtual_restaurant_name").alias("brand"),
    ]


def label_counts() -> list[Column]:
    """Return aggregate expressions over the counted report that count the report rows for each label."""
    labels = {
        "in_range_rows": IN_RANGE,
        "near_rows": within_tolerance_label(),
        "out_of_range_rows": OUT_OF_RANGE,
        "unknown_rows": UNKNOWN,
    }
    return [
        sum_where(F.col("is_out_of_range") == label, "copies").alias(name)
        for name, label in labels.items()
    ]


def expand_copies(counted_df: DataFrame, ordered: bool) -> DataFrame:
    """Repeat each row of the counted report ``copies`` times, optionally sorted by name and then day.

    Rows with many copies are split into chunks first, so a skewed listing is spread over many tasks, even when sorted.
    """
    chunks = _split_into_chunks(
        counted_df.withColumn("first_copy", F.lit(0)), MAX_COPIES_PER_CHUNK
    )
    chunk_key = (*REPORT_ORDER, "rule_slug", *TIME_COLUMNS, "first_copy")
    chunks = chunks.repartition(
        get_shuffle_partitions(counted_df.sparkSession), *chunk_key
    )
    if ordered:
        chunks = _split_into_chunks(chunks, MAX_COPIES_PER_SORTED_ROW).orderBy(
            *chunk_key
        )
    return chunks.select(
        *REPORT_COLUMNS, F.explode(F.sequence(F.lit(1), "copies"))
    ).select(*REPORT_COLUMNS)


def _split_into_chunks(counted_df: DataFrame, max_copies: int) -> DataFrame:
    """Split each row into chunks of at most ``max_copies`` copies, identified by their offset ``first_copy``."""
    offsets = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(max_copies))
    return counted_df.select("*", F.explode(offsets).alias("offset")).select(
        *REPORT_COLUMNS,
        F.least(F.col("copies") - F.col("offset"), F.lit(max_copies)).alias("copies"),
        (F.col("first_copy") + F.col("offset")).alias("first_copy"),
    )


def reconcile_hours(
    rule_hours: DataFrame,
    menu_hours: DataFrame,
    tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES,
    ordered: bool = False,
) -> DataFrame:
    """Build the report from two window tables, with one labelled row per matched pair and per unmatched window."""
    counted_df = reconcile_counts(
        count_windows(rule_hours), count_windows(menu_hours), tolerance_minutes
    )
    return expand_copies(counted_df, ordered)
