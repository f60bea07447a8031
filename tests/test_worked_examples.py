"""Edge-case tests for each query, using small synthetic tables and hand-computed expected results."""

from datetime import UTC, date, datetime

import pytest

from kitchenclock.plans.catalog import get_named_queries
from tests.builders import (
    at,
    make_daily_windows,
    fetch,
    make_menu_response,
    make_rule_response,
    wrap_rules_json,
    write_tables,
)
from tests.comparing import assert_same_rows

QUERIES = get_named_queries()
WITHIN_TOLERANCE_LABEL = "Out of Range with 5 mins difference"
DAY = "monday 09:00 17:00"
EVENING = "monday 18:00 22:00"
NIGHT = "sunday 22:00 02:00"
ERROR_RESPONSE = '{"error": 500}'


def rule(fetch_id: int, *windows: str, **fields):
    return fetch(fetch_id, make_rule_response(*windows), **fields)


def menu(fetch_id: int, *windows: str, **fields):
    return fetch(fetch_id, make_menu_response(*windows), **fields)


@pytest.fixture
def over(spark, tmp_path):
    """Return a factory that writes the input tables and returns a function to run a named query against them."""

    def make_query_runner(**tables):
        data_dir = write_tables(tmp_path, **tables)
        return lambda query_name: QUERIES[query_name](spark, data_dir)

    return make_query_runner


def test_gaps_wrap_at_midnight_only_when_enabled(over):
    run_query = over(
        rule_feed=[
            rule(
                1,
                "monday 9:00 23:59",
                "tuesday 09:00 17:00",
                "friday 09:06 24:00",
                "sunday 09:00 17:00",
            )
        ]
        * 2,
        menu_feed=[
            menu(1, "monday 09:00 00:00", "tuesday 09:05 17:00", "friday 09:00 23:00")
        ],
    )
    expected_gaps = [("open", 0, 0, True), ("open", -5, 5, True), ("open", 6, 6, False)]
    expected_gaps += [("close", 1439, 1439, False), ("close", 0, 0, True)]
    assert_same_rows(run_query("clock_gaps"), [(*gap, 2) for gap in expected_gaps])
    assert_same_rows(
        run_query("approx_gap_quantiles"),
        [
            ("monday", "close", 2, 1439, 1439, 1439),
            ("tuesday", "open", 2, 5, 5, 5),
            ("friday", "open", 2, 6, 6, 6),
        ],
    )
    expected_by_tolerance = {
        0: [(False, 0, 0, 6, 2), (True, 0, 0, 6, 2)],
        1: [(False, 0, 0, 6, 2), (True, 0, 2, 4, 2)],
        **dict.fromkeys((5, 10, 15, 30, 60), [(False, 0, 2, 4, 2), (True, 0, 4, 2, 2)]),
    }
    assert_same_rows(
        run_query("tolerance_sweep"),
        [
            (minutes, *row)
            for minutes, rows in expected_by_tolerance.items()
            for row in rows
        ],
    )


def test_summaries_rank_ties_equally_and_separate_null_groups_from_subtotals(over):
    run_query = over(
        rule_feed=[
            rule(fetch_id, DAY, name=name) for fetch_id, name in enumerate("ABC")
        ]
        + [rule(3, DAY, name="b", slug="K")],
        menu_feed=[menu(1, DAY, EVENING, name="a"), menu(2, EVENING, name="B")],
        kitchens=[("k", 7, None)],
    )
    assert_same_rows(
        run_query("brand_scorecard"),
        [("a", 2, 1, 1, 0.5, 1), ("b", 2, 2, 1, 1.0, 1), ("c", 1, 1, 0, None, 3)],
    )
    assert_same_rows(
        run_query("label_rollup"),
        [
            ("metro_day", 7, "monday", 1, 0, 2, 1),
            ("metro_day", None, "monday", 0, 0, 0, 1),
            ("metro", 7, None, 1, 0, 2, 1),
            ("metro", None, None, 0, 0, 0, 1),
            ("day", None, "monday", 1, 0, 2, 2),
            ("all", None, None, 1, 0, 2, 2),
        ],
    )
    assert_same_rows(
        run_query("report_fanout"),
        [
            (1, "k", "a", 1, 2, 2),
            (2, "K", "b", 1, 0, 1),
            (3, "k", "b", 1, 1, 1),
            (4, "k", "c", 1, 0, 1),
        ],
    )


def test_latest_response_breaks_timestamp_ties_by_highest_fetch_id(over):
    rule_json = '{"days_of_week": ["MONDAY", "FRIDAY"], "from": "09:00", "to": "17:00"}'
    latest_valid_fetch = fetch(
        3,
        wrap_rules_json(
            f'[{rule_json}, {rule_json}, {{"from": "01:00", "to": "02:00"}}]'
        ),
        name="BRAND",
        hour=10,
    )
    failed_fetches = [
        fetch(1, ERROR_RESPONSE, hour=10),
        fetch(4, ERROR_RESPONSE, hour=10),
        fetch(4, ERROR_RESPONSE, hour=10),
    ]
    extra_day_flag_response = make_menu_response(DAY, DAY, NIGHT).replace(
        "true]", "true, true]"
    )
    run_query = over(
        rule_feed=[
            rule(9, EVENING, hour=9),
            rule(2, EVENING, hour=10),
            latest_valid_fetch,
            latest_valid_fetch,
            *failed_fetches,
        ],
        menu_feed=[
            fetch(1, extra_day_flag_response),
            menu(2, DAY, slug="alone"),
            fetch(3, ERROR_RESPONSE, slug="never"),
        ],
    )
    assert_same_rows(
        run_query("latest_responses"),
        [
            ("rule", "k", "brand", "BRAND", 3, at(10), 3, 1),
            ("menu", "k", "brand", "Brand", 1, at(1), 1, 0),
            ("menu", "alone", "brand", "Brand", 2, at(2), 1, 0),
        ],
    )
    assert_same_rows(
        run_query("latest_mismatch_report"),
        [
            *[
                (
                    "k",
                    "BRAND",
                    "k",
                    "monday",
                    "09:00",
                    "17:00",
                    "09:00",
                    "17:00",
                    "In Range",
                )
            ]
            * 4,
            ("k", "BRAND", "k", None, "01:00", "02:00", None, None, "Unknown"),
            ("k", "Brand", "k", None, None, None, "22:00", "02:00", "Unknown"),
            ("k", "Brand", "k", "sunday", None, None, "22:00", "02:00", "Unknown"),
            (
                "alone",
                "Brand",
                "alone",
                "monday",
                None,
                None,
                "09:00",
                "17:00",
                "Unknown",
            ),
        ],
    )


def test_catalogs_and_menus_preserve_array_indices_when_elements_are_skipped(over):
    catalogs_json = """{"availability_by_catalog": {"STANDARD_DELIVERY": {}, "PICKUP": {"schedule_rules": [
        7, {"days_of_week": ["Mon", "MONDAY"], "from": "09:00:00", "to": "17:00"}]}}}"""
    menus_json = """{"data": {"menus": [null, {"sections": [{"title": "Drinks"}, {"title": 5, "regularHours": [
        null, {"startTime": "9:00", "endTime": "17:00", "daysBitArray": [1, 0, 0, 0, 0, 0, 0, 1]}]}]}]}}"""
    run_query = over(
        rule_feed=[fetch(1, catalogs_json)] * 2, menu_feed=[fetch(1, menus_json)] * 2
    )
    assert_same_rows(
        run_query("rule_hours_all_catalogs"),
        [
            (1, "k", "Brand", "PICKUP", 0, 0, None, None, None),
            (1, "k", "Brand", "PICKUP", 1, 0, "mon", "09:00", "17:00"),
            (1, "k", "Brand", "PICKUP", 1, 1, "monday", "09:00", "17:00"),
        ],
    )
    assert_same_rows(
        run_query("menu_window_sources"),
        [("k", "brand", "1", 1, None, 1, "monday", "9:00", "17:00")],
    )
    assert_same_rows(
        run_query("catalog_agreement"),
        [
            ("k", "brand", "PICKUP", 1, 1, 1, True),
            ("k", "brand", "STANDARD_DELIVERY", 0, 1, 0, False),
        ],
    )


def test_brand_standard_hours_breaks_ties_by_smallest_slug(over):
    schedules = {
        "a": [DAY],
        "b": [DAY],
        "Z": [EVENING, NIGHT],
        "c": [EVENING, NIGHT],
        "closed": [],
    }
    run_query = over(
        rule_feed=[
            rule(fetch_id, *schedules[slug], slug=slug)
            for fetch_id, slug in enumerate(schedules)
        ],
        menu_feed=[
            menu(1, DAY, slug="a"),
            menu(2, DAY, slug="b"),
            menu(3, slug="closed"),
        ],
    )
    diff_counts = {"a": (1, 2), "b": (1, 2), "Z": (0, 0), "c": (0, 0)}
    expected = [
        ("rule", "brand", slug, 4, 2, *counts) for slug, counts in diff_counts.items()
    ]
    assert_same_rows(run_query("brand_standard_hours"), expected)


def test_shifts_pair_by_start_time_and_gaps_wrap_at_midnight(over):
    run_query = over(
        rule_feed=[
            rule(1, "monday 17:00 23:59", "monday 11:00 14:00", "friday 10:00 12:00")
        ],
        menu_feed=[
            menu(
                1,
                "monday 11:05 14:00",
                "monday 17:00 00:00",
                "friday 09:00 11:00",
                "friday 11:00 13:00",
            )
        ],
    )

    def run_without_keys(query_name: str):
        return run_query(query_name).drop("slug", "brand")

    closed_days = ["closed"] * 3
    assert_same_rows(
        run_without_keys("weekly_schedule_grid"),
        [
            (
                "rule",
                "11:00-14:00,17:00-23:59",
                *closed_days,
                "10:00-12:00",
                "closed",
                "closed",
            ),
            (
                "menu",
                "11:05-14:00,17:00-00:00",
                *closed_days,
                "09:00-11:00,11:00-13:00",
                "closed",
                "closed",
            ),
        ],
    )
    assert_same_rows(
        run_without_keys("paired_shift_report"),
        [
            ("monday", 1, 660, 840, 665, 840, WITHIN_TOLERANCE_LABEL),
            ("monday", 2, 1020, 1439, 1020, 0, WITHIN_TOLERANCE_LABEL),
            ("friday", 1, 600, 720, 540, 660, "Out of Range"),
            ("friday", 2, None, None, 660, 780, "Menu only"),
        ],
    )
    assert_same_rows(
        run_without_keys("nearest_window_match"),
        [
            ("rule", "monday", 660, 840, 665, 840, 5),
            ("rule", "monday", 1020, 1439, 1020, 0, 1),
            ("rule", "friday", 600, 720, 540, 660, 120),
            ("menu", "monday", 665, 840, 660, 840, 5),
            ("menu", "monday", 1020, 0, 1020, 1439, 1),
            ("menu", "friday", 540, 660, 600, 720, 120),
            ("menu", "friday", 660, 780, 600, 720, 120),
        ],
    )
    expected_edits = [("remove", "monday", 1020, 1439), ("remove", "friday", 600, 720)]
    expected_edits += [
        ("add", "monday", 1020, 0),
        ("add", "friday", 540, 660),
        ("add", "friday", 660, 780),
    ]
    assert_same_rows(run_without_keys("hours_fix_list"), expected_edits)


def test_mismatch_causes_reports_first_matching_cause(over):
    cases = {
        "09:00 00:00": (0, -1, "midnight_notation"),
        "09:05 00:00": (-5, -1, "small_gap"),
        "21:00 11:59": (720, 720, "am_pm"),
        "09:00 11:59": (0, 720, "am_pm"),
        "10:00 00:59": (-60, -60, "zone_shift"),
        "08:54 23:59": (6, 0, "open_only"),
        "09:00 22:59": (0, 60, "close_only"),
        "08:30 23:29": (30, 30, "both_ends"),
    }
    run_query = over(
        rule_feed=[
            rule(fetch_id, "monday 09:00 23:59", slug=times)
            for fetch_id, times in enumerate(cases)
        ],
        menu_feed=[
            menu(fetch_id, f"monday {times}", slug=times)
            for fetch_id, times in enumerate(cases)
        ],
    )
    assert_same_rows(
        run_query("mismatch_causes"),
        [(times, "brand", "monday", 1, *expected) for times, expected in cases.items()],
    )


def test_open_minutes_include_start_time_and_exclude_end_time(over):
    run_query = over(
        rule_feed=[
            rule(1, "monday 09:00 10:00"),
            rule(2, "monday 10:00 10:30", name="B"),
            rule(3, slug="z", name="A"),
        ],
        menu_feed=[
            menu(1, "monday 09:30 10:00"),
            menu(2, name="B"),
            menu(3, "sunday 23:45 00:16", slug="z", name="A"),
        ],
        kitchens=[("k", 1, None), ("z", 1, None)],
        metros=[(1, "Twin", "UTC"), (2, "Twin", "UTC")],
    )
    assert_same_rows(
        run_query("worst_listings_per_metro"),
        [
            (1, "Twin", 1, "z", "a", 31),
            (1, "Twin", 2, "k", "b", 30),
            (1, "Twin", 3, "k", "brand", 30),
        ],
    )
    open_counts_by_slot = {
        (1, 0): (0, 1, 0),
        (1, 540): (1, 0, 0),
        (1, 570): (1, 1, 1),
        (1, 600): (1, 0, 0),
    }
    slots = [
        (metro_id, minute) for metro_id in (1, 2) for minute in range(0, 10080, 30)
    ]
    assert_same_rows(
        run_query("open_listings_by_slot"),
        [(*slot, *open_counts_by_slot.get(slot, (0, 0, 0))) for slot in slots],
    )
    assert_same_rows(
        run_query("kitchen_peak_brands"),
        [("k", 2, 90, 1, 540, 90), ("z", 1, 31, 1, 0, 31)],
    )


def test_open_at_instant_handles_daylight_saving_transition(over):
    # In New York these timestamps are Sunday 03:30 (30 minutes after the DST transition) and Friday 22:00.
    sunday_ts = datetime(2024, 3, 10, 7, 30, tzinfo=UTC)
    friday_ts = datetime(2024, 3, 30, 2, tzinfo=UTC)
    run_query = over(
        rule_feed=[
            rule(1, "sunday 03:30 04:00", hour=151.5),
            rule(2, "friday 09:00 22:00", hour=151.51),
        ],
        menu_feed=[menu(200, *make_daily_windows("22:00", "22:01"))],
        kitchens=[("k", 1, None)],
        metros=[(1, "East", "America/New_York")],
    )
    assert_same_rows(
        run_query("open_at_instant"),
        [
            (sunday_ts, "k", "brand", 8850, True, None),
            (friday_ts, "k", "brand", 7080, False, True),
        ],
    )


def test_reports_reason_for_days_missing_from_one_platform(over):
    two_day_response = wrap_rules_json(
        '[{"days_of_week": ["FRIDAY", "Monday"], "from": "09:00", "to": "17:00"}]'
    )
    run_query = over(
        rule_feed=[
            *[fetch(5, ERROR_RESPONSE, "failing")] * 2,
            fetch(6, two_day_response, "two"),
            rule(7, slug="shut"),
        ],
        menu_feed=[
            menu(fetch_id, DAY, DAY, slug=slug)
            for fetch_id, slug in enumerate(["absent", "failing", "two", "shut"])
        ],
    )
    assert_same_rows(
        run_query("one_sided_days").drop("brand"),
        [
            ("absent", "monday", "rule", 2, "not_listed"),
            ("failing", "monday", "rule", 2, "never_usable"),
            ("two", "monday", "rule", 2, "later_weekday"),
            ("shut", "monday", "rule", 2, "no_hours"),
            ("two", "friday", "menu", 1, "day_closed"),
        ],
    )
    assert_same_rows(
        run_query("listing_coverage").drop("brand"),
        [
            ("absent", "absent", "open", 0, 1, at(0), at(0)),
            ("failing", "failed", "open", 1, 1, at(1), at(5)),
            ("two", "open", "open", 1, 1, at(2), at(6)),
            ("shut", "no_hours", "open", 1, 1, at(3), at(7)),
        ],
    )


def test_one_hour_late_and_one_week_stale_thresholds_are_exclusive(over):
    barely_late_fetch = (
        3,
        "stale",
        "Brand",
        make_rule_response(),
        at(24, microseconds=-1),
        at(25, microseconds=999_998),
    )
    run_query = over(
        rule_feed=[
            rule(1, hour=24, loaded_hour=25),
            rule(2, hour=24, name=None),
            barely_late_fetch,
            barely_late_fetch,
        ],
        menu_feed=[fetch(1, ERROR_RESPONSE, "", hour=192)],
    )
    assert_same_rows(
        run_query("feed_health_daily"),
        [
            ("rule", date(2024, 3, 4), 2, 1, 0, 0, 1, 3600),
            ("rule", date(2024, 3, 5), 2, 2, 0, 1, 0, 3600),
            ("menu", date(2024, 3, 12), 1, 1, 1, 0, 0, 0),
        ],
    )
    assert_same_rows(
        run_query("stale_listings"),
        [
            ("rule", "stale", "brand", barely_late_fetch[4], 168, barely_late_fetch[4]),
            ("menu", "", "brand", None, None, at(192)),
        ],
    )


def test_quality_profile_counts_each_window_once_per_issue(over):
    windows = ("mon 9:00 09:00", "monday 22:00 02:00", "monday 24:00 25:00")
    run_query = over(
        rule_feed=[rule(1, *windows), fetch(2, wrap_rules_json("[{}]"), name=None)]
    )
    issues = "null_name null_day odd_day null_time invalid_clock unpadded_clock overnight equal_times".split()
    expected = [
        row
        for issue in issues
        for row in [("rule", issue, 1, 0.25), ("menu", issue, 0, None)]
    ]
    assert_same_rows(run_query("window_quality_profile"), expected)


def test_history_queries_handle_timestamp_ties_and_three_day_flapping_boundary(over):
    run_query = over(
        rule_feed=[
            rule(1, DAY, hour=0),
            rule(2, EVENING, hour=24),
            fetch(3, ERROR_RESPONSE, hour=30),
            rule(4, DAY, hour=96),
            rule(5, EVENING, hour=168.5),
        ],
        menu_feed=[
            menu(1, DAY, hour=24),
            menu(2, EVENING, hour=50),
            menu(3, hour=96),
            menu(4, DAY, hour=96),
        ],
    )

    def run_without_keys(query_name: str):
        return run_query(query_name).drop("slug", "brand", "day")

    day_window = (540, 1020)
    evening_window = (1080, 1320)
    added = [
        ("rule", 2, 24, evening_window),
        ("rule", 4, 96, day_window),
        ("rule", 5, 168.5, evening_window),
    ]
    added += [("menu", 2, 50, evening_window), ("menu", 4, 96, day_window)]
    removed = [
        ("rule", 2, 24, day_window),
        ("rule", 4, 96, evening_window),
        ("rule", 5, 168.5, day_window),
    ]
    removed += [("menu", 2, 50, day_window), ("menu", 3, 96, evening_window)]
    assert_same_rows(
        run_without_keys("hours_change_log"),
        [
            (feed, fetch_id, at(hour), change_type, *window)
            for change_type, rows in {"added": added, "removed": removed}.items()
            for feed, fetch_id, hour, window in rows
        ],
    )
    assert_same_rows(
        run_without_keys("mismatch_episodes"),
        [(at(24), at(50), "both"), (at(168.5), None, "rule")],
    )
    assert_same_rows(
        run_without_keys("change_propagation_lag"),
        [
            ("rule", 2, at(24), "followed", 26 * 3600),
            ("rule", 3, at(96), "already", None),
            ("rule", 4, at(168.5), "not_followed", None),
            ("menu", 2, at(50), "already", None),
            ("menu", 3, at(96), "not_followed", None),
            ("menu", 4, at(96), "already", None),
        ],
    )
    assert_same_rows(
        run_without_keys("flapping_listings"), [("rule", 4, 1, at(24), at(24))]
    )
    match_counts = (1, 0, 0, 0)
    mismatch_counts = (0, 1, 0, 0)
    daily_counts = enumerate(
        [
            (0, 0, 1, 0),
            mismatch_counts,
            match_counts,
            match_counts,
            match_counts,
            match_counts,
            match_counts,
            mismatch_counts,
        ],
        start=4,
    )
    assert_same_rows(
        run_query("daily_agreement_trend"),
        [(date(2024, 3, day), *counts) for day, counts in daily_counts],
    )


def test_reconciliation_resolves_rename_chains_and_ignores_cycles(over):
    renames = [("old", "middle"), ("middle", "new"), ("x", "y"), ("y", "x")]
    run_query = over(
        rule_feed=[
            rule(1, EVENING, slug="new"),
            rule(2, DAY, slug="old"),
            rule(3, DAY, slug="x"),
        ],
        menu_feed=[menu(1, DAY, slug="middle"), menu(2, DAY, slug="y")],
        slug_renames=[
            (rename_id, *rename, at(-1)) for rename_id, rename in enumerate(renames)
        ],
    )
    assert_same_rows(
        run_query("reconcile_across_renames").drop("brand"),
        [
            ("new", 3, 2, 1, "agree"),
            ("x", 1, 3, None, "rule_only"),
            ("y", 1, None, 2, "menu_only"),
        ],
    )
