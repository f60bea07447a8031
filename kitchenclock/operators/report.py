"""The main report, which compares the opening hours published by the two platforms."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions import menus, rules
from kitchenclock.functions.labels import (
    DEFAULT_TOLERANCE_MINUTES,
    Times,
    classify_hours,
)
from kitchenclock.functions.rules import DEFAULT_CATALOG
from kitchenclock.functions.sql import register_functions
from kitchenclock.operators.fetches import (
    LISTING_KEY,
    get_latest_fetches,
    parse_menu_fetches,
    parse_rule_fetches,
)
from kitchenclock.operators.reconcile import (
    REPORT_COLUMNS,
    REPORT_ORDER,
    TIME_COLUMNS,
    count_windows,
    expand_copies,
    reconcile_counts,
)
from kitchenclock.operators.validation import (
    raise_on_invalid_clock_times,
    raise_on_payload_errors,
)
from kitchenclock.operators.windows import menu_feed_hours, rule_feed_hours
from kitchenclock.sources.storage import materialize

REPORT_VIEW = "hours_mismatch_report"


def counted_report(
    rule_feed: DataFrame,
    menu_feed: DataFrame,
    *,
    catalog: str = DEFAULT_CATALOG,
    tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES,
) -> DataFrame:
    """Build the report with a ``copies`` count in place of duplicate rows. Use this as the input for summaries."""
    rule_counts = count_windows(rule_feed_hours(rule_feed, catalog))
    return reconcile_counts(
        rule_counts, count_windows(menu_feed_hours(menu_feed)), tolerance_minutes
    )


def hours_mismatch_report(
    rule_feed: DataFrame,
    menu_feed: DataFrame,
    *,
    catalog: str = DEFAULT_CATALOG,
    tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES,
    strict: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Join every rule window to every menu window of the same store and weekday, and label each pair.

    Both feeds need the columns b_name, vb_name and response; the response may be JSON text or already parsed. All
    stored responses are included, and unmatched windows are kept with the label 'Unknown'.

    Args:
        catalog: the rule platform's catalog to compare.
        tolerance_minutes: maximum difference in both the open and close time for the label
            'Out of Range with N mins difference'.
        strict: validate the input first, and raise StrictModeError for a malformed response or an invalid clock time
            that determines a label. Otherwise malformed parts are skipped and such pairs are 'Out of Range'.
        ordered: sort by restaurant name and weekday text, nulls first. Turning this off saves a shuffle.
    """
    counted_df = counted_report(
        rule_feed, menu_feed, catalog=catalog, tolerance_minutes=tolerance_minutes
    )
    if strict:
        raise_on_payload_errors(rule_feed, menu_feed)
        counted_df = materialize(counted_df)
        raise_on_invalid_clock_times(counted_df)
    return expand_copies(counted_df, ordered)


def latest_mismatch_report(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Build the main report from each listing's latest usable fetch per feed, ignoring older responses.

    Selecting those fetches already partitions both feeds by listing. The join reuses that partitioning, and windows are
    then matched within each row.
    """

    def get_latest_windows(
        fetches: DataFrame,
        entries_column: str,
        extract_windows: Callable[[str], Column],
        feed: str,
    ) -> DataFrame:
        latest_df = get_latest_fetches(fetches, "vb_name", entries_column)
        return latest_df.select(
            *LISTING_KEY,
            F.col("vb_name").alias(f"{feed}_name"),
            extract_windows(entries_column).alias(f"{feed}s"),
        )

    rule_df = get_latest_windows(
        parse_rule_fetches(rule_feed), "rules", rules.windows, "rule"
    )
    menu_df = get_latest_windows(
        parse_menu_fetches(menu_feed), "blocks", menus.windows, "menu"
    )
    has_rule = F.col("rule").isNotNull()

    def matches_rule(menu_window: Column) -> Column:
        is_unmatched = ~F.coalesce(
            F.array_contains("rules.day", menu_window["day"]), F.lit(False)
        )
        return F.when(has_rule, menu_window["day"] == F.col("rule.day")).otherwise(
            is_unmatched
        )

    # Append a null placeholder to the rule windows so that unmatched menu windows still get a row.
    window_pairs = (
        rule_df.join(menu_df.hint("merge"), list(LISTING_KEY), "full_outer")
        .withColumn("rule", F.explode_outer(F.concat("rules", F.array(F.lit(None)))))
        .withColumn("menu", F.explode_outer(F.filter("menus", matches_rule)))
        .where(has_rule | F.col("menu").isNotNull())
        .withColumns(
            {column: F.col(column.replace("_", ".", 1)) for column in TIME_COLUMNS}
        )
    )
    columns = {
        "rule_slug": F.col("slug"),
        "menu_slug": F.col("slug"),
        "virtual_restaurant_name": F.when(has_rule, F.col("rule_name")).otherwise(
            F.col("menu_name")
        ),
        "day": F.coalesce("rule.day", "menu.day"),
        "is_out_of_range": classify_hours(Times.of("rule"), Times.of("menu")),
    }
    return (
        window_pairs.withColumns(columns)
        .select(*REPORT_COLUMNS)
        .orderBy(*REPORT_ORDER, "rule_slug", *TIME_COLUMNS)
    )


def register_report(report: DataFrame, view_name: str = REPORT_VIEW) -> DataFrame:
    """Register the report as a temporary view, along with the SQL function ``regular_hours``, and return the report."""
    register_functions(report.sparkSession)
    report.createOrReplaceTempView(view_name)
    return report
