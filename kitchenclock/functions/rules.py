"""Parsing of rule platform responses, where each catalog contains a list of schedule rules.

::

    {"availability_by_catalog": {"STANDARD_DELIVERY": {"schedule_rules": [
        {"days_of_week": ["MONDAY"], "from": "09:00:00.000", "to": "17:00:00.000"}]}}}
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenclock.functions.clock import clock_columns, weekday_index
from kitchenclock.functions.evaluation import takes_names
from kitchenclock.functions.payload import Document, scalar_text
from kitchenclock.functions.schedule import build_schedule

DEFAULT_CATALOG = "STANDARD_DELIVERY"

RULE_TYPE = "struct<days_of_week:array<variant>,from:variant,to:variant>"
CATALOG_TYPE = f"struct<schedule_rules:array<{RULE_TYPE}>>"


@takes_names
def is_usable(response: Document) -> Column:
    """Check whether the response contains a catalogs object (possibly empty) rather than an error."""
    return response.at("availability_by_catalog").is_object()


@takes_names
def catalogs(response: Document) -> Column:
    """Return a map from catalog name to a struct containing its schedule_rules."""
    return response.at("availability_by_catalog").get(f"map<string,{CATALOG_TYPE}>")


def schedule_rules(response: Document, catalog: str = DEFAULT_CATALOG) -> Column:
    """Extract the array of rules for one catalog. Elements that are not objects become null."""
    escaped_name = catalog.replace("`", "``")
    return response.at("availability_by_catalog").get(
        f"struct<`{escaped_name}`:{CATALOG_TYPE}>"
    )[catalog]["schedule_rules"]


def day_text(day: Column) -> Column:
    """Convert a days_of_week element to a lowercase string without validating it."""
    return F.lower(scalar_text(day))


def first_day(rule: Column) -> Column:
    """Return a rule's first listed weekday, which is the only one the main report uses."""
    return day_text(F.get(rule["days_of_week"], 0))


@takes_names
def window_columns(rule: Column) -> list[Column]:
    """Return a rule's day, open_time and close_time columns. Missing or non-scalar values become null."""
    return [first_day(rule).alias("day"), *clock_columns(rule["from"], rule["to"])]


@takes_names
def windows(rules: Column) -> Column:
    """Convert an array of rules to an array of (day, open_time, close_time) structs."""
    return F.transform(rules, lambda rule: F.struct(*window_columns(rule)))


@takes_names
def schedule(rules: Column) -> Column:
    """Build a schedule from an array of rules, including every weekday of each rule."""

    def to_day_indexes(days: Column) -> Column:
        return F.transform(days, lambda day: weekday_index(day_text(day)))

    return build_schedule(
        rules["from"], rules["to"], F.transform(rules["days_of_week"], to_day_indexes)
    )
