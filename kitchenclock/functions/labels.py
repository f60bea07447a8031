"""Classification of a pair of opening windows into one of four match labels."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenclock.functions.clock import clock_gap_minutes

DEFAULT_TOLERANCE_MINUTES = 5

# Label values used in the report.
IN_RANGE = "In Range"
WITHIN_TOLERANCE_TEMPLATE = "Out of Range with {minutes} mins difference"
OUT_OF_RANGE = "Out of Range"
UNKNOWN = "Unknown"


class Times(NamedTuple):
    """Names of the columns that hold a window's opening and closing time strings."""

    open: str
    close: str

    @classmethod
    def of(cls, feed: str) -> "Times":
        """Return the report's time column names for the 'rule' or 'menu' feed."""
        return cls(f"{feed}_open_time", f"{feed}_close_time")


def within_tolerance_label(tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES) -> str:
    """Return the label for windows that differ by no more than the tolerance."""
    if tolerance_minutes < 0:
        raise ValueError(f"the tolerance must not be negative, got {tolerance_minutes}")
    return WITHIN_TOLERANCE_TEMPLATE.format(minutes=tolerance_minutes)


def hours_equal(rule_cols: Times, menu_cols: Times) -> Column:
    """Check whether both the opening and closing time strings match; null if a missing time makes it indeterminate."""
    return (F.col(rule_cols.open) == F.col(menu_cols.open)) & (
        F.col(rule_cols.close) == F.col(menu_cols.close)
    )


def hours_differ(rule_cols: Times, menu_cols: Times) -> Column:
    """Check whether the opening or closing time strings differ; null if a missing time makes it indeterminate."""
    return ~hours_equal(rule_cols, menu_cols)


def hours_within_tolerance(
    rule_cols: Times,
    menu_cols: Times,
    tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES,
) -> Column:
    """Check whether both times are within the tolerance; null if a missing or invalid time makes it indeterminate."""
    open_within_tolerance = (
        clock_gap_minutes(rule_cols.open, menu_cols.open) <= tolerance_minutes
    )
    close_within_tolerance = (
        clock_gap_minutes(rule_cols.close, menu_cols.close) <= tolerance_minutes
    )
    return open_within_tolerance & close_within_tolerance


def classify_hours(
    rule_cols: Times,
    menu_cols: Times,
    tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES,
) -> Column:
    """Return the label for a pair of windows, never null. Equal strings are in range even if they are invalid times."""
    return (
        F.when(hours_equal(rule_cols, menu_cols), IN_RANGE)
        .when(hours_differ(rule_cols, menu_cols).isNull(), UNKNOWN)
        .when(
            hours_within_tolerance(rule_cols, menu_cols, tolerance_minutes),
            within_tolerance_label(tolerance_minutes),
        )
        .otherwise(OUT_OF_RANGE)
    )
