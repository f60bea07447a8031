"""Tests for the mismatch report's join, labels and sort order."""

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitchenclock import (
    StrictModeError,
    hours_mismatch_report,
    read_feeds,
    reconcile_hours,
)
from kitchenclock.functions.labels import Times, classify_hours
from kitchenclock.jobs.publish import HOURS_SCHEMA
from kitchenclock.operators.reconcile import TIME_COLUMNS
from kitchenclock.plans.catalog import get_named_queries
from tests.builders import feed, fetch, make_menu_response, make_rule_response
from tests.comparing import assert_same_rows, collect_rows

SAME = "In Range"
NEAR = "Out of Range with 5 mins difference"
FAR = "Out of Range"
UNKNOWN = "Unknown"

LABELLED_TIMES = [
    ("09:00", "17:00", "09:00", "17:00", SAME),
    ("09:05", "16:55", "09:00", "17:00", NEAR),
    ("09:06", "17:00", "09:00", "17:00", FAR),
    ("10:00", "16:00", "09:00", "17:00", FAR),
    ("09:00", "23:59", "09:00", "00:00", FAR),
    (None, None, "09:00", "17:00", UNKNOWN),
    ("09:00", None, "09:00", "17:00", UNKNOWN),
    ("09:01", None, "09:00", "17:00", FAR),
    ("9:00", "17:00", "09:00", "17:00", NEAR),
    ("09:00", "24:00", "09:00", "24:00", SAME),
    ("09:00", "24:00", "09:00", "23:59", FAR),
    ("09:01", "24:00", "09:00", "24:00", FAR),
    ("9:00\n", "17:00", "09:00", "17:00", FAR),
]


@pytest.mark.parametrize("sides", [("rule", "menu"), ("menu", "rule")])
def test_classify_hours_is_symmetric(spark, sides):
    times_df = spark.createDataFrame(
        [case[:4] for case in LABELLED_TIMES], list(TIME_COLUMNS)
    )
    assert_same_rows(
        times_df.select("*", classify_hours(*map(Times.of, sides))), LABELLED_TIMES
    )


def test_report_end_to_end(spark):
    split_shift = ("monday 11:00 14:00", "monday 17:00 22:00")
    rule_feed = feed(
        spark,
        fetch(
            1,
            make_rule_response("monday 09:00 17:00", "friday 09:03 17:00"),
            "s1",
            "ALPHA",
        ),
        fetch(2, make_rule_response(*split_shift), "s2", "Beta"),
        fetch(3, make_rule_response("tuesday 08:00 12:00"), "S3", "Gamma"),
    )
    menu_feed = feed(
        spark,
        fetch(
            1,
            make_menu_response(
                "monday 09:00 17:00", "friday 09:00 17:00", "sunday 10:00 14:00"
            ),
            "s1",
            "Alpha",
        ),
        fetch(2, make_menu_response(*split_shift), "s2", "Beta"),
        fetch(3, make_menu_response("tuesday 08:00 12:00"), "s3", "Gamma"),
    )
    assert collect_rows(hours_mismatch_report(rule_feed, menu_feed)) == [
        ("s1", "ALPHA", "s1", "friday", "09:03", "17:00", "09:00", "17:00", NEAR),
        ("s1", "ALPHA", "s1", "monday", "09:00", "17:00", "09:00", "17:00", SAME),
        ("s1", "Alpha", "s1", "sunday", None, None, "10:00", "14:00", UNKNOWN),
        ("s2", "Beta", "s2", "monday", "11:00", "14:00", "11:00", "14:00", SAME),
        ("s2", "Beta", "s2", "monday", "11:00", "14:00", "17:00", "22:00", FAR),
        ("s2", "Beta", "s2", "monday", "17:00", "22:00", "11:00", "14:00", FAR),
        ("s2", "Beta", "s2", "monday", "17:00", "22:00", "17:00", "22:00", SAME),
        ("S3", "Gamma", "S3", "tuesday", "08:00", "12:00", None, None, UNKNOWN),
        ("s3", "Gamma", "s3", "tuesday", None, None, "08:00", "12:00", UNKNOWN),
    ]


WINDOWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["k", "K", None]),
        st.sampled_from(["a", "A", None]),
        st.sampled_from(["monday", None]),
        st.sampled_from(["09:00", "09:05", None]),
        st.just("17:00"),
    ),
    max_size=40,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(rule_windows=WINDOWS_STRATEGY, menu_windows=WINDOWS_STRATEGY)
def test_reconcile_hours_matches_nested_loop_full_outer_join(
    spark, rule_windows, menu_windows
):
    def keys_match(rule, menu):
        join_keys = rule[:3] + menu[:3]
        return None not in join_keys and (rule[0], rule[1].lower(), rule[2]) == (
            menu[0],
            menu[1].lower(),
            menu[2],
        )

    def get_keys(window):
        return window[0], window[1], window[0], window[2]

    expected = [
        (*get_keys(r), *r[3:], *m[3:])
        for r, m in product(rule_windows, menu_windows)
        if keys_match(r, m)
    ]
    expected += [
        (*get_keys(r), *r[3:], None, None)
        for r in rule_windows
        if not any(keys_match(r, m) for m in menu_windows)
    ]
    expected += [
        (*get_keys(m), None, None, *m[3:])
        for m in menu_windows
        if not any(keys_match(r, m) for r in rule_windows)
    ]
    rule_hours_df = spark.createDataFrame(rule_windows, HOURS_SCHEMA.format("rule"))
    menu_hours_df = spark.createDataFrame(
        menu_windows, HOURS_SCHEMA.format("menu")
    ).repartition(3)
    assert_same_rows(
        reconcile_hours(rule_hours_df, menu_hours_df).drop("is_out_of_range"), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "hours_mismatch_report",
        "latest_mismatch_report",
        "catalog_mismatch_report",
        "report_from_json_files",
        "sort_report",
    ],
)
def test_reports_are_sorted_by_name_and_day_with_nulls_first(spark, sample_dir, name):
    rows = get_named_queries()[name](spark, sample_dir).collect()
    sort_keys = [
        [(value is not None, value) for value in (row.virtual_restaurant_name, row.day)]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_report_can_be_queried_from_sql(spark, awkward_dir):
    report_df = get_named_queries()["hours_mismatch_report"](spark, awkward_dir)
    label_counts_df = spark.sql(
        "SELECT is_out_of_range, count(*) FROM hours_mismatch_report GROUP BY 1"
    )
    assert dict(collect_rows(label_counts_df)) == Counter(
        row[-1] for row in collect_rows(report_df)
    )


def test_label_includes_configured_tolerance(spark):
    rule_feed = feed(
        spark, fetch(1, make_rule_response("monday 09:20 17:00", "friday 09:21 17:00"))
    )
    menu_feed = feed(
        spark, fetch(1, make_menu_response("monday 09:00 17:00", "friday 09:00 17:00"))
    )
    report_df = hours_mismatch_report(rule_feed, menu_feed, tolerance_minutes=20)
    assert [row[-1] for row in collect_rows(report_df)] == [
        FAR,
        "Out of Range with 20 mins difference",
    ]
    with pytest.raises(ValueError, match="negative"):
        hours_mismatch_report(rule_feed, menu_feed, tolerance_minutes=-1)


def test_strict_mode_error_identifies_invalid_fetch(spark):
    menu_feed = feed(
        spark,
        fetch(1, make_menu_response("monday 09:00 17:00")),
        fetch(42, "null", slug="broken"),
    )
    with pytest.raises(
        StrictModeError, match="null_response in the menu feed at fetch_id=42"
    ):
        hours_mismatch_report(feed(spark), menu_feed, strict=True)
    with pytest.raises(StrictModeError, match="b_name='broken'"):
        hours_mismatch_report(feed(spark), menu_feed.drop("fetch_id"), strict=True)


def test_strict_mode_rejects_invalid_times_only_when_computing_a_difference(spark):
    rule_feed = feed(
        spark, fetch(1, make_rule_response("monday 09:00 24:00", "friday 09:00 25:00"))
    )
    matching_menu_feed = feed(spark, fetch(1, make_menu_response("monday 09:00 24:00")))
    assert [
        row[-1]
        for row in collect_rows(
            hours_mismatch_report(rule_feed, matching_menu_feed, strict=True)
        )
    ] == [UNKNOWN, SAME]
    with pytest.raises(StrictModeError, match="'24:00' in the rule feed"):
        hours_mismatch_report(
            rule_feed,
            feed(spark, fetch(1, make_menu_response("monday 09:00 23:59"))),
            strict=True,
        )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("feed_name", ["rule", "menu"])
def test_previews_return_a_subset_of_raw_feed_rows(spark, request, tables, feed_name):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    queries = get_named_queries()
    feed_rows = Counter(collect_rows(getattr(read_feeds(spark, data_dir), feed_name)))
    filtered_preview_df = (
        queries["preview_feed"](spark, data_dir)
        .where(f"feed = '{feed_name}'")
        .drop("feed")
    )
    for preview_df in (
        queries[f"preview_{feed_name}_feed"](spark, data_dir),
        filtered_preview_df,
    ):
        preview_rows = Counter(collect_rows(preview_df))
        assert preview_rows <= feed_rows and preview_rows.total() == min(
            1000, feed_rows.total()
        )
