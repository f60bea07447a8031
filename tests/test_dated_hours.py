"""Test the opening calendar and accuracy against confirmed hours, using small synthetic tables."""

from datetime import UTC, datetime, timedelta
from itertools import groupby
from random import Random
from zoneinfo import ZoneInfo

import pytest

from kitchenclock.functions.clock import WEEKDAYS
from kitchenclock.plans.open_time import opening_calendar, published_hours_accuracy
from tests.builders import (
    at,
    make_daily_windows,
    fetch,
    make_menu_response,
    make_rule_response,
    write_tables,
)
from tests.comparing import (
    NO_COALESCE_CONF,
    assert_matches_sql,
    assert_same_rows,
    settings,
)

MINUTE = timedelta(minutes=1)


def places(*zones: str) -> dict[str, list[tuple]]:
    """Build kitchen and metro rows with one kitchen per time zone, using the zone name as its slug."""
    return {
        "kitchens": [(zone, metro_id, None) for metro_id, zone in enumerate(zones)],
        "metros": [(metro_id, "Area", zone) for metro_id, zone in enumerate(zones)],
    }


def test_periods_merge_across_weeks_and_schedule_changes(spark, tmp_path):
    always_open = make_daily_windows("00:00", "00:00")
    monday = ["sunday 22:00 02:00", "monday 02:00 10:00"]
    menus = [
        (1, always_open, 5.5),
        (2, [], 100),
        (3, always_open, 100),
        (4, monday, 169),
        (5, always_open, 400),
    ]
    data_dir = write_tables(
        tmp_path,
        menu_feed=[
            fetch(i, make_menu_response(*windows), "UTC", hour=hour)
            for i, windows, hour in menus
        ]
        * 2,
        rule_feed=[
            fetch(1, make_rule_response("monday 00:00 12:00"), "UTC"),
            fetch(2, "<html>", "UTC"),
            fetch(3, make_rule_response(), "UTC"),
            fetch(4, make_rule_response(*always_open), "No/Zone"),
        ],
        **places("UTC", "No/Zone"),
    )
    assert_same_rows(
        opening_calendar(spark, data_dir, until=at(340)).drop("slug", "brand"),
        [
            ("menu", at(5.5), at(178)),
            ("menu", at(334), at(340)),
            ("rule", at(1), at(3)),
        ],
    )


def test_calendar_matches_local_time_for_every_minute(spark, tmp_path):
    # This range covers DST transitions that fall back, advance 30 minutes, skip midnight, and occur at midnight UTC.
    zones = (
        "America/St_Johns",
        "Australia/Lord_Howe",
        "America/Asuncion",
        "Europe/Chisinau",
        "Asia/Kathmandu",
    )
    start = datetime(2020, 10, 1, tzinfo=UTC)
    until = datetime(2020, 11, 3, tzinfo=UTC)
    windows = [
        "saturday 23:30 00:20",
        "sunday 00:50 01:15",
        "sunday 01:45 02:10",
        "sunday 02:20 02:40",
    ]
    saturday_start = WEEKDAYS.index("saturday") * 1440
    offset_ranges = [(1410, 1460), (1490, 1515), (1545, 1570), (1580, 1600)]
    open_minutes = {
        saturday_start + minute for bounds in offset_ranges for minute in range(*bounds)
    }

    def get_expected_periods(zone: str) -> list[tuple]:
        def is_open(instant: datetime) -> bool:
            local_time = instant.astimezone(ZoneInfo(zone))
            return (
                local_time.weekday() * 1440 + local_time.hour * 60 + local_time.minute
                in open_minutes
            )

        instants = (start + i * MINUTE for i in range((until - start) // MINUTE))
        runs = [
            list(run) for is_open_run, run in groupby(instants, is_open) if is_open_run
        ]
        return [(zone, run[0], run[-1] + MINUTE) for run in runs]

    fetches = [
        (i, zone, "Brand", make_menu_response(*windows), start, start)
        for i, zone in enumerate(zones)
    ]
    calendar_df = opening_calendar(
        spark, write_tables(tmp_path, menu_feed=fetches, **places(*zones)), until
    )
    assert_same_rows(
        calendar_df.drop("feed", "brand"),
        [row for zone in zones for row in get_expected_periods(zone)],
    )


def test_periods_merge_across_partitions_and_dst_transitions(spark, tmp_path):
    rng = Random(7)
    zones = ("America/New_York", "Europe/London", "Australia/Lord_Howe")
    daily = make_daily_windows("00:00", "00:00")
    schedules = [
        daily,
        daily,
        daily[1:],
        daily[:-1],
        make_daily_windows("22:00", "02:30"),
        ["sunday 12:00 12:00"],
        [],
    ]
    hours = [
        (zone, rng.randrange(1700) / 2)
        for zone, n in zip(zones, (200, 30, 5), strict=True)
        for _ in range(n)
    ]
    fetches = [
        fetch(fetch_id, make_menu_response(*rng.choice(schedules)), zone, hour=hour)
        for fetch_id, (zone, hour) in enumerate(hours)
    ]
    data_dir = write_tables(tmp_path, menu_feed=fetches, **places(*zones))
    with settings(spark, NO_COALESCE_CONF):
        assert_matches_sql(
            opening_calendar(spark, data_dir), "opening_calendar", data_dir
        )


def test_calendar_end_must_be_timezone_aware(spark, empty_dir):
    with pytest.raises(ValueError, match="time zone"):
        opening_calendar(spark, empty_dir, until=datetime(2024, 4, 8))


def test_accuracy_uses_latest_applicable_confirmation(spark, tmp_path):
    invalid_windows = [
        None,
        ("mon", "09:00", "17:00"),
        ("monday", "24:00", "17:00"),
        ("monday", None, "17:00"),
    ]
    confirmations = [
        (1, at(1), None, [("MONDAY", "9:30", "18:00:00"), *invalid_windows]),
        (2, at(2), at(3), invalid_windows),
        (3, at(0), None, None),
        (4, at(3), at(3), []),
        (5, at(4), at(5), [("sunday", "23:00", "10:00")]),
    ]
    data_dir = write_tables(
        tmp_path,
        rule_feed=[
            fetch(fetch_id, make_rule_response("monday 09:00 17:00"))
            for fetch_id in range(5)
        ]
        * 2,
        menu_feed=[
            fetch(1, "<html>"),
            fetch(2, make_menu_response()),
            fetch(3, make_menu_response(), slug="K"),
        ],
        confirmed_hours=[
            (confirmation_id, "k", "BRAND", *rest)
            for confirmation_id, *rest in confirmations
        ]
        * 2,
    )
    expected_rule_rows = [
        (1, 1, 30, 60),
        (2, 2, 480, 0),
        (3, 1, 30, 60),
        (4, 5, 420, 600),
    ]
    assert_same_rows(
        published_hours_accuracy(spark, data_dir).drop("slug", "brand"),
        [("menu", 2, 2, 0, 0), *(("rule", *row) for row in expected_rule_rows)],
    )


def test_heavily_overlapping_confirmations_match_brute_force(spark, tmp_path):
    rng = Random(3)
    starts = [rng.randrange(1000) for _ in range(400)]
    periods = [
        (start, start + rng.randrange(1 + 4000 // (i + 8)))
        for i, start in enumerate(starts)
    ]
    data_dir = write_tables(
        tmp_path,
        menu_feed=[fetch(hour, make_menu_response()) for hour in range(1500)],
        confirmed_hours=[
            (i, "k", "Brand", *map(at, period), []) for i, period in enumerate(periods)
        ],
    )
    latest = {hour: i for i, period in enumerate(periods) for hour in range(*period)}
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            published_hours_accuracy(spark, data_dir).select(
                "fetch_id", "confirmation_id"
            ),
            latest.items(),
        )
