"""Strict-mode validation for the report. Non-strict runs skip malformed responses and label invalid times instead."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions import menus
from kitchenclock.functions.clock import is_valid_time
from kitchenclock.functions.labels import OUT_OF_RANGE, Times
from kitchenclock.functions.payload import (
    Document,
    flatten_non_null,
    is_array,
    is_truthy,
    string_or_null,
)
from kitchenclock.operators.fetches import unpivot_feeds
from kitchenclock.operators.reconcile import listing_key_columns
from kitchenclock.operators.windows import parse_responses, union_feeds


class StrictModeError(ValueError):
    """Raised in strict mode for a malformed response or an invalid clock time."""


def _extract_fields(nodes: Column, name: str, data_type: str) -> Column:
    """Extract a field from each variant in an array; null where it is missing or cannot be cast."""
    return nodes.try_cast(f"array<struct<{name}:{data_type}>>")[name]


def _count_matching(nodes: Column, condition: Callable[[Column], Column]) -> Column:
    return F.array_size(F.filter(nodes, condition))


def _is_invalid_json(response: Document) -> Column:
    return F.col("response").isNotNull() & ~response.is_parsed()


def _is_malformed_array(node: Column) -> Column:
    return ~is_array(node) & is_truthy(node)


def _unpivot_error_counts(
    parsed: DataFrame, identity: list[str], error_counts: dict[str, Column]
) -> DataFrame:
    """Return one row per response and error type with a positive count."""
    counts_by_error = F.map_from_arrays(
        F.lit(list(error_counts)),
        F.array(*(count.cast("bigint") for count in error_counts.values())),
    )
    return parsed.select(
        *identity, F.explode(counts_by_error).alias("fault", "occurrences")
    ).where("occurrences > 0")


def _find_rule_errors(rule_feed: DataFrame, identity: list[str]) -> DataFrame:
    parsed, response = parse_responses(rule_feed)
    return _unpivot_error_counts(
        parsed, identity, {"invalid_json": _is_invalid_json(response)}
    )


def _find_menu_errors(menu_feed: DataFrame, identity: list[str]) -> DataFrame:
    parsed, response = parse_responses(menu_feed)
    menu_nodes, section_nodes, hours_nodes, block_nodes = map(
        F.col, ("menus", "sections", "hours", "blocks")
    )
    nodes = (
        parsed.withColumn("menus", menus.extract_menus(response, "variant"))
        .withColumn(
            "sections",
            flatten_non_null(_extract_fields(menu_nodes, "sections", "array<variant>")),
        )
        .withColumn("hours", _extract_fields(section_nodes, "regularHours", "variant"))
        .withColumn(
            "blocks", flatten_non_null(hours_nodes.try_cast("array<array<variant>>"))
        )
    )
    is_null_response = F.col("response").isNull() | (
        ~response.is_object() & F.is_variant_null(response.get())
    )
    text_sections = menus.extract_menus(response, "struct<sections:binary>")["sections"]
    blocks = block_nodes.try_cast(
        "array<struct<startTime:variant,endTime:variant,daysBitArray:variant>>"
    )
    error_counts = {
        "invalid_json": _is_invalid_json(response),
        "null_response": is_null_response,
        "null_menu": _count_matching(menu_nodes, F.is_variant_null),
        "null_section": _count_matching(section_nodes, F.is_variant_null),
        "null_block": _count_matching(block_nodes, F.is_variant_null),
        "text_sections": _count_matching(
            text_sections, lambda sections: string_or_null(sections) != ""
        ),
        "bad_hours": _count_matching(hours_nodes, _is_malformed_array),
        "bad_flags": _count_matching(
            blocks,
            lambda block: _is_malformed_array(block["daysBitArray"])
            & menus.has_times(block),
        ),
    }
    return _unpivot_error_counts(nodes, identity, error_counts)


def find_payload_errors(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return one deduplicated row per feed, fetch and error type, with the number of invalid nodes in the response.

    Either feed can produce 'invalid_json'. The menu feed is also checked for a null response, menu, section or block
    ('null_response', 'null_menu', 'null_section', 'null_block'), a string in place of sections ('text_sections'), and
    hours or day flags that are truthy but not arrays ('bad_hours', 'bad_flags'). Missing containers are not errors.
    """
    return union_feeds(
        _find_rule_errors(rule_feed, ["fetch_id"]),
        _find_menu_errors(menu_feed, ["fetch_id"]),
    ).distinct()


def find_invalid_clock_times(counted_report: DataFrame) -> DataFrame:
    """Return the invalid clock times in the counted report's 'Out of Range' rows, with a row count for each.

    Other rows are not checked, since equal or missing times are never subtracted.
    """
    return (
        counted_report.where(F.col("is_out_of_range") == OUT_OF_RANGE)
        .select(
            "*",
            unpivot_feeds(F.array(*Times.of("rule")), F.array(*Times.of("menu"))).alias(
                "feed", "times"
            ),
        )
        .select("*", F.explode(F.array_distinct("times")).alias("clock_text"))
        .where(~is_valid_time(F.col("clock_text")))
        .groupBy(*listing_key_columns(), "feed", "clock_text")
        .agg(F.sum("copies").alias("report_rows"))
    )


def raise_on_payload_errors(rule_feed: DataFrame, menu_feed: DataFrame) -> None:
    """Raise StrictModeError identifying a fetch with a malformed response, if there is one."""
    for feed_name, feed, find_errors in (
        ("rule", rule_feed, _find_rule_errors),
        ("menu", menu_feed, _find_menu_errors),
    ):
        identity = [
            column
            for column in ("fetch_id", "b_name", "vb_name")
            if column in feed.columns
        ]
        if error := find_errors(feed, identity).first():
            fetch_details = ", ".join(
                f"{column}={error[column]!r}" for column in identity
            )
            raise StrictModeError(
                f"{error['fault']} in the {feed_name} feed at {fetch_details}"
            )


def raise_on_invalid_clock_times(counted_report: DataFrame) -> None:
    """Raise StrictModeError identifying an invalid clock time, if there is one."""
    if error := find_invalid_clock_times(counted_report).first():
        listing = f"slug={error['slug']!r}, brand={error['brand']!r}"
        raise StrictModeError(
            f"invalid clock {error['clock_text']!r} in the {error['feed']} feed at {listing}"
        )
