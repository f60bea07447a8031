"""Generate synthetic, deliberately corrupted input tables with a high rate of edge cases.

Names, times and timestamps are sampled from small pools, so ties, overlaps and recurring schedules are common.
Any JSON node may be missing or have the wrong type.
"""

import json
from pathlib import Path
from random import Random

from kitchenclock.functions.clock import WEEKDAYS
from tests.builders import at, write_tables

SLUGS = [
    "k-1",
    "K-1",
    "k_1",
    "k-2",
    "k-2 ",
    "k-3",
    "k-4",
    "old-4",
    "#5",
    "--",
    "",
    None,
]
NAMES = [
    *(
        "Wing Depot",
        "WING DEPOT",
        "Wing  Depot",
        "Wing Depôt",
        "Wings Depot Co",
        "wing dep0t",
    ),
    *(
        'Say "hi", 🌶\\',
        "two\nlines\r\n",
        " padded ",
        "ab",
        "b",
        "aaaa",
        "aaaaaa",
        "食堂",
        "",
        None,
    ),
]
CLOCKS = [
    "00:00",
    "00:03",
    "02:00",
    "9:00",
    "09:00",
    "09:05",
    "09:06",
    "10:00",
    "17:00",
    "18:00",
    "21:00",
    "23:59",
]
EDGE_CASE_TIMES = [
    "24:00",
    "9:30:00",
    "9:5",
    "",
    " 9:30",
    "9:30\n",
    "٠٩:٣٠",
    "closed",
    "[1]",
    "null",
]
EDGE_CASE_TIMES += [930, 0, 9.5, True, False]
EDGE_CASE_FLAGS = [
    0,
    1,
    2,
    0.0,
    -0.0,
    None,
    "",
    "0",
    "false",
    "a,b",
    '"',
    [],
    [0, 0],
    {},
    {"a": 0, "b": [1]},
]
EDGE_CASE_DAYS = ["MON", " monday", "", 1, True, None, ["MONDAY"]]
EDGE_CASE_NODES = [
    None,
    "",
    "text",
    "[1,1]",
    0,
    7,
    True,
    False,
    [],
    {},
    [None],
    {"sections": 1},
]
MALFORMED_RESPONSES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    "<html>",
    '{"error":{"code":429}}',
    '{"data":{"menus":{',
]
METROS = [
    (1, "Bay", "America/New_York"),
    (2, "Bay", "Asia/Kolkata"),
    (3, "Lost", "No/Zone"),
    (4, "Far", "UTC"),
]
HOUR_OFFSETS = [
    0,
    0.1,
    0.2,
    1,
    1 + 1 / 6,
    1.3,
    2,
    23.5,
    24,
    73,
    150,
    151.5,
    300,
    480,
    490,
    600,
    601,
    648,
    658,
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.weeks = [self.week() for _ in range(12)]

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def spoil(self, value, replacements=EDGE_CASE_NODES, probability: float = 0.03):
        return (
            self.random.choice(replacements) if self.sometimes(probability) else value
        )

    def node(self, fields: dict):
        return self.spoil(
            {
                key: self.spoil(value)
                for key, value in fields.items()
                if not self.sometimes(0.01)
            }
        )

    def week(self) -> list[tuple[list[int], str, str]]:
        return [
            (
                self.random.sample([0, 1, 5, 6], self.random.randint(1, 3)),
                *self.random.choices(CLOCKS, k=2),
            )
            for _ in range(self.random.randint(0, 4))
        ]

    def time(self, time_str: str):
        return self.spoil(
            (
                time_str + ":00.000"
                if len(time_str) == 5 and self.sometimes(0.5)
                else time_str
            ),
            EDGE_CASE_TIMES,
        )

    def catalog(self, schedule):
        rules = [
            {
                "days_of_week": [
                    self.spoil(WEEKDAYS[day].upper(), EDGE_CASE_DAYS) for day in days
                ],
                "from": self.time(start),
                "to": self.time(end),
            }
            for days, start, end in schedule
        ]
        return self.node({"schedule_rules": [self.node(rule) for rule in rules]})

    def flags(self, days: list[int]) -> list:
        return [
            self.spoil(day % 7 in days, EDGE_CASE_FLAGS)
            for day in range(self.spoil(7, [0, 3, 9], 0.1))
        ]

    def menu(self, schedule):
        blocks = [
            {
                "startTime": self.time(start),
                "endTime": self.time(end),
                "daysBitArray": self.flags(days),
            }
            for days, start, end in schedule
        ]
        sections = [
            {"title": "Mains", "regularHours": [self.node(block) for block in blocks]},
            {"Title": "Sides"},
        ]
        return self.node(
            {
                "sections": [
                    self.node(section) for section in self.random.sample(sections, 2)
                ]
            }
        )

    def response(self, feed: str) -> str | None:
        if self.sometimes(0.2):
            return self.random.choice(MALFORMED_RESPONSES)
        schedule = self.random.choice(
            self.weeks[:2] if self.sometimes(0.6) else self.weeks
        )
        if feed == "rule":
            catalogs = [
                name
                for name in ("STANDARD_DELIVERY", "PICKUP", "a.b c")
                if self.sometimes(0.9)
            ]
            payload = {
                "availability_by_catalog": self.spoil(
                    {name: self.catalog(schedule) for name in catalogs}
                )
            }
        else:
            keys = self.random.sample(["m", "0", "a.b", ""], self.spoil(1, [0, 3], 0.2))
            menus = {key: self.menu(schedule) for key in keys}
            payload = {
                "data": self.node(
                    {"menus": list(menus.values()) if self.sometimes(0.2) else menus}
                )
            }
        text = json.dumps(payload, indent=self.random.choice([None, 1]))
        return text + self.spoil("", [" ", " x", "{}", ",1", "]"])

    def names(self) -> tuple[str | None, str | None]:
        if self.sometimes(0.5):
            return self.random.choice(SLUGS[:4]), self.random.choice(NAMES[:3])
        return self.random.choice(SLUGS), self.random.choice(NAMES)

    def feed(self, name: str, n_fetches: int = 300) -> list[tuple]:
        rows = []
        for fetch_id in range(n_fetches):
            hour = self.random.choice(HOUR_OFFSETS)
            fetched_at = at(hour, microseconds=self.spoil(0, [1, 500_000], 0.1))
            loaded_at = at(hour + self.random.choice([0.01, 0.01, 1, 1.01, 30, 200]))
            rows += [
                (fetch_id, *self.names(), self.response(name), fetched_at, loaded_at)
            ] * self.spoil(1, [2, 3], 0.1)
        return self.random.sample(rows, len(rows))

    def line(self) -> str:
        feed = self.random.choice(["rule", "menu"])
        timestamp = at(self.random.choice([*HOUR_OFFSETS, 700, 700, 701])).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        )
        bad_timestamps = [
            "2024-04-31T08:00:00Z",
            "2024-04-01T24:00:00Z",
            "2024-04-01T23:59:60Z",
            "2024-04-01 08:00:00",
        ]
        fields = dict(zip(("b_name", "vb_name"), self.names(), strict=True))
        fields |= {
            "feed": self.spoil(feed, ["MENU", "test"]),
            "fetched_at": self.spoil(timestamp, bad_timestamps, 0.1),
        }
        text = json.dumps(self.node({**fields, "response": "@"}))
        return self.spoil(
            text.replace('"@"', (self.response(feed) or "null").replace("\n", "")),
            ["", "  ", "# note"],
        )

    def review(self, review_id: int) -> tuple:
        names = (*self.names(), *self.names())
        return (
            review_id,
            *names,
            self.random.choice([True, *[False] * 8, None]),
            self.spoil(at(review_id * 15), [None], 0.1),
        )

    def confirmation(self, confirmation_id: int) -> tuple:
        def maybe_corrupt_time(time_str: str) -> str | None:
            return self.spoil(
                time_str, [None, "24:00", "9:30:00", "09:30:59", "closed"], 0.1
            )

        hours = [
            self.spoil(
                (
                    self.spoil(WEEKDAYS[day].title(), [None, "MON"]),
                    maybe_corrupt_time(start),
                    maybe_corrupt_time(end),
                ),
                [None],
            )
            for days, start, end in self.random.choice(self.weeks)
            for day in days
        ]
        valid_from, valid_to = map(at, self.random.choices(HOUR_OFFSETS, k=2))
        return (
            confirmation_id,
            *self.names(),
            valid_from,
            self.spoil(valid_to, [None], 0.3),
            self.spoil(hours, [None], 0.1),
        )

    def tables(self) -> dict[str, list[tuple]]:
        lines = [self.line() for _ in range(200)]
        lines += self.random.choices(lines, k=60)
        slugs = SLUGS[:-1]
        renames = [(f"c{step}", f"c{step + 1}") for step in range(20)]
        renames += [
            ("c20", "k-3"),
            ("old-4", "k-4"),
            ("k_1", "k-1"),
            ("x", "y"),
            ("y", "x"),
            ("#5", "x"),
            ("C3", None),
        ]
        renames += [("k-2", "k-2"), ("z", "k-2"), ("z", "k-3"), ("z", "k-4")]
        return {
            "rule_feed": self.feed("rule"),
            "menu_feed": self.feed("menu"),
            "feed_lines": [
                (line_id, f"part-{line_id % 3}.jsonl", line)
                for line_id, line in enumerate(lines)
            ],
            "kitchens": [
                (slug, self.random.choice([1, 1, 1, 2, 3, 9, None]), None)
                for slug in slugs[:-1]
            ],
            "metros": METROS,
            "slug_renames": [
                (rename_id, *pair, at(-rename_id % 2))
                for rename_id, pair in enumerate(renames)
            ]
            * 2,
            "match_reviews": [self.review(review_id) for review_id in range(40)],
            "confirmed_hours": [
                self.confirmation(confirmation_id) for confirmation_id in range(120)
            ]
            * 2,
        }


def write_edge_case_tables(folder: Path, seed: int) -> str:
    return write_tables(folder, **EdgeCaseGenerator(seed).tables())
