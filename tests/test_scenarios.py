"""Tests for the labels assigned to common discrepancies between a store's rule and menu responses."""

import json
from collections import Counter

import pytest

from kitchenclock import hours_mismatch_report
from kitchenclock.functions.clock import WEEKDAYS
from tests.builders import feed, fetch, wrap_rules_json

OPEN_DAYS = [day.upper() for day in WEEKDAYS[:6]]
DAY_FLAGS = [True] * 6 + [False]
LABELS = ("In Range", "Out of Range with 5 mins difference", "Out of Range", "Unknown")


def rules(
    start="09:00:00.000", end="21:00:00.000", days=tuple([day] for day in OPEN_DAYS)
) -> list[dict]:
    return [
        {"days_of_week": day_names, "from": start} | ({"to": end} if end else {})
        for day_names in days
    ]


def section(start="09:00", end="21:00", flags=DAY_FLAGS) -> dict:
    return {
        "regularHours": [{"startTime": start, "endTime": end, "daysBitArray": flags}]
    }


# Scenario name -> (overrides for a baseline store open six days a week, expected row counts in LABELS order).
SCENARIOS = {
    "same": ({}, (6, 0, 0, 0)),
    "five minutes off": ({"rules": rules("09:05:00", "20:55:00")}, (0, 6, 0, 0)),
    "six minutes off": ({"rules": rules("09:06:00")}, (0, 0, 6, 0)),
    "name in capitals, other seconds": (
        {"rule_name": "BRAND", "rules": rules("09:00:59", "21:00:59")},
        (6, 0, 0, 0),
    ),
    "slug in capitals": ({"rule_slug": "SLUG IN CAPITALS"}, (0, 0, 0, 12)),
    "no rules": ({"rules": []}, (0, 0, 0, 6)),
    "no menus": ({"menus": []}, (0, 0, 0, 6)),
    "one rule for all days": ({"rules": rules(days=[OPEN_DAYS])}, (1, 0, 0, 5)),
    "split shifts": (
        {
            "rules": rules(end="14:00") + rules("17:00"),
            "menus": [[section(end="14:00"), section("17:00")]],
        },
        (12, 0, 12, 0),
    ),
    "repeated menu": ({"menus": [[section()], [section()]]}, (12, 0, 0, 0)),
    "midnight notation": (
        {"rules": rules(end="23:59"), "menus": [[section(end="00:00")]]},
        (0, 0, 6, 0),
    ),
    "no closing time": ({"rules": rules(end=None)}, (0, 0, 0, 6)),
    "no closing time, later opening": ({"rules": rules("09:01", None)}, (0, 0, 6, 0)),
    "numeric flags, empty sections": (
        {"menus": [[section(flags=[1] * 6 + [0]), {}, section("")]]},
        (6, 0, 0, 0),
    ),
    "other catalog": ({"catalog": "OTHER"}, (0, 0, 0, 6)),
    "windows without a day": (
        {
            "rules": rules() + rules(days=[[]]),
            "menus": [[section(flags=[*DAY_FLAGS, True])]],
        },
        (6, 0, 0, 2),
    ),
}


@pytest.fixture(scope="module")
def label_counts(spark) -> Counter:
    rule_rows, menu_rows = [], []
    for fetch_id, (slug, (overrides, _)) in enumerate(SCENARIOS.items()):
        response = wrap_rules_json(
            json.dumps(overrides.get("rules", rules())),
            overrides.get("catalog", "STANDARD_DELIVERY"),
        )
        rule_rows.append(
            fetch(
                fetch_id,
                response,
                overrides.get("rule_slug", slug),
                overrides.get("rule_name", "Brand"),
            )
        )
        menus = {
            f"m{i}": {"sections": sections}
            for i, sections in enumerate(overrides.get("menus", [[section()]]))
        }
        menu_rows.append(fetch(fetch_id, json.dumps({"data": {"menus": menus}}), slug))
    report_df = hours_mismatch_report(feed(spark, *rule_rows), feed(spark, *menu_rows))
    return Counter(
        (row.rule_slug.lower(), row.is_out_of_range) for row in report_df.collect()
    )


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_scenario_produces_expected_label_counts(label_counts, scenario):
    assert (
        tuple(label_counts[scenario, label] for label in LABELS)
        == SCENARIOS[scenario][1]
    )
