"""The general algorithms, each against a brute-force version."""

from itertools import groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from kitchenclock.functions import spans
from kitchenclock.operators.graph import connected_components, resolve_successor_chains
from kitchenclock.operators.open_time import overlapping_windows
from kitchenclock.operators.similarity import near_miss_listings, similar_brand_names
from kitchenclock.operators.timeline import Running, Timeline
from tests.builders import feed, fetch
from tests.comparing import NO_COALESCE_CONF, assert_same_rows, collect_rows, settings


def random_schedule(random: Random) -> list[int]:
    clocks = [0, 1, 59, 60, 720, 1380, 1439, random.randrange(1440)]
    days = random.choices([0, 0, 1, 3, 5, 6, 6], k=random.randrange(7))
    return sorted(
        {
            (day * 1440 + random.choice(clocks)) * 1440 + random.choice(clocks)
            for day in days
        }
    )


def to_open_minutes(*windows: int) -> set[int]:
    minutes = set()
    for window in windows:
        minute, close = divmod(window, 1440)
        minutes.add(minute)
        while (minute := (minute + 1) % 10080) % 1440 != close:
            minutes.add(minute)
    return minutes


def to_interval_edges(minutes: set[int]) -> list[int]:
    return [
        minute
        for minute in range(10081)
        if (minute in minutes) != (minute - 1 in minutes)
    ]


def test_span_arithmetic_equals_sets_of_minutes(spark):
    random = Random(1)
    minutes = random.choices([0, 60, 1439, 10079], k=200)
    cases = [
        (random_schedule(random), random_schedule(random), minute) for minute in minutes
    ]
    edges = spans.open_edges("first")
    computed = spark.createDataFrame(
        cases, "first array<int>, second array<int>, minute int"
    ).select(
        edges,
        spans.either_edges("first", "second"),
        spans.symmetric_difference_edges(edges, spans.open_edges("second")),
        spans.total_minutes(edges),
        spans.covers_minute(F.col("first"), F.col("minute")),
        spans.hourly_profile(edges),
    )
    for (first, second, minute), row in zip(cases, computed.collect(), strict=True):
        own, other = to_open_minutes(*first), to_open_minutes(*second)
        profile = [
            len(own.intersection(range(start, start + 60))) / 60
            for start in range(0, 10080, 60)
        ]
        assert row[:3] == (
            to_interval_edges(own),
            to_interval_edges(own | other),
            to_interval_edges(own ^ other),
        )
        assert row[3:] == (len(own), minute in own, profile)


def test_overlap_sweep_equals_comparing_all_pairs(spark):
    random = Random(2)
    schedules = {str(number): random_schedule(random) for number in range(150)}
    expected = []
    for slug, schedule in schedules.items():
        for window in schedule:
            shared = [
                to_open_minutes(window) & to_open_minutes(other)
                for other in schedule
                if other != window
            ]
            if any(shared):
                times = window // 1440 % 1440, window % 1440
                expected.append(
                    (slug, *times, sum(map(bool, shared)), len(set().union(*shared)))
                )
    rows = [("rule", slug, "brand", schedule) for slug, schedule in schedules.items()]
    schema = "feed string, slug string, brand string, schedule array<int>"
    result = overlapping_windows(spark.createDataFrame(rows, schema))
    assert_same_rows(result.drop("feed", "brand", "day"), expected)


@pytest.mark.parametrize("slugs", ["aaaaaabc", "abcdefghijklmnopqrstuvwxyz"])
def test_running_aggregates_equal_loops(spark, slugs):
    random = Random(3)
    # Values are sparse, so that some have to be carried across slices that hold none.
    values = [
        random.randrange(99) if random.random() < 0.03 else None for _ in range(400)
    ]
    rows = [(random.choice(slugs), step, value) for step, value in enumerate(values)]
    table = spark.createDataFrame(rows, "slug string, step int, value int")
    with settings(spark, NO_COALESCE_CONF):
        timeline = Timeline.of(table.withColumn("brand", F.lit("brand")), ["step"])
    variants = list(product((min, max, sum), ("before", "after")))
    columns = {
        f"{how.__name__}_{side}": Running(how.__name__, F.col("value"), side)
        for how, side in variants
    }

    def running(row, function, side):
        others = [
            other for other in rows if other[0] == row[0] and other[2] is not None
        ]
        values = [
            other[2]
            for other in others
            if (other[1] < row[1] if side == "before" else other[1] > row[1])
        ]
        return function(values) if values else None

    expected = [
        (*row, *(running(row, *variant) for variant in variants)) for row in rows
    ]
    assert_same_rows(
        timeline.scan(["slug", "brand"], ["step"], **columns).rows().drop("brand"),
        expected,
    )


def test_chains_equal_walking_step_by_step(spark):
    random = Random(4)
    successors = {f"long-{step}": f"long-{step + 1}" for step in range(300)}
    successors |= {f"loop-{step}": f"loop-{(step + 1) % 16}" for step in range(16)} | {
        "into-loop": "loop-3"
    }
    successors |= {f"n{node}": f"n{random.randrange(220)}" for node in range(200)}

    def walk(node):
        for hops in range(len(successors) + 1):
            if node not in successors:
                return node, hops
            node = successors[node]
        return None, None

    result = resolve_successor_chains(
        spark.createDataFrame(list(successors.items()), "node string, successor string")
    )
    assert_same_rows(result, [(node, *walk(node)) for node in successors])


def test_components_equal_merging_sets(spark):
    random = Random(5)
    edges = [(f"path-{step}", f"path-{step + 1}") for step in range(200)]
    edges += [("hub", f"leaf-{leaf}") for leaf in range(200)]
    edges += [
        (f"n{random.randrange(300)}", f"n{random.randrange(300)}") for _ in range(170)
    ]
    groups = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups |= dict.fromkeys(merged, merged)

    odd_edges = [("alone", "alone"), ("hub", None), (None, None), *edges[:5]]
    labels = connected_components(
        spark.createDataFrame(edges + odd_edges, "a string, b string")
    )
    by_label = groupby(
        sorted(collect_rows(labels), key=lambda row: row[::-1]), key=lambda row: row[1]
    )
    found = sorted([node for node, _ in members] for _, members in by_label)
    assert found == sorted(
        sorted(group) for group in set(groups.values()) if len(group) > 1
    )


@pytest.fixture(scope="module")
def crowded_names():
    """Two overlapping sets of short and long names with many near copies, the short ones over a tiny alphabet."""
    random = Random(6)
    stems = [
        "".join(random.choices("abc", k=length))
        for length in (1, 2, 3, 4, 5, 6, 8, 10, 14, 20, 60) * 3
    ]

    def vary(name: str) -> str:
        for _ in range(random.randrange(3)):
            place = random.randrange(len(name) + 1)
            name = (
                name[:place]
                + random.choice(["", "a", "b", "z"])
                + name[place + random.randrange(2) :]
            )
        return name

    essay = "".join(random.choices("abcdefghijklmnopqrstuvwxy", k=1500))
    long_names = [
        {essay[:70], essay[:103], essay[:150], essay},
        {essay[:66], essay[:102], essay[:110], essay[1:]},
    ]
    return [
        ({vary(stem) for stem in [*stems, "a" * 12] * 6} - {""}) | long
        for long in long_names
    ]


def make_single_kitchen_feeds(spark, names):
    return [
        feed(
            spark, *(fetch(number, None, name=name) for number, name in enumerate(side))
        )
        for side in names
    ]


def edit_distance(first: str, second: str) -> int:
    previous = range(len(second) + 1)
    for row, letter in enumerate(first, 1):
        current = [row]
        for column, other in enumerate(second):
            current.append(
                min(
                    previous[column] + (letter != other),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_near_misses_equal_comparing_all_pairs(spark, crowded_names, max_edits):
    rule, menu = crowded_names
    pairs = [
        ("k", r, "k", m, edit_distance(r, m))
        for r, m in product(rule - menu, menu - rule)
    ]
    expected = [pair for pair in pairs if pair[-1] <= max_edits]
    assert len(expected) > 50
    assert_same_rows(
        near_miss_listings(*make_single_kitchen_feeds(spark, crowded_names), max_edits),
        expected,
    )


@pytest.mark.parametrize("least", [0.3, 0.6, 0.8])
def test_similar_brands_equal_comparing_all_pairs(spark, crowded_names, least):
    rule, menu = crowded_names
    pieces = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in rule | menu
    }
    candidates = product([name for name in rule - menu if pieces[name]], menu)
    pairs = [
        (r, m, len(pieces[r] & pieces[m]) / len(pieces[r] | pieces[m]))
        for r, m in candidates
    ]
    expected = [
        (r, m, round(similarity, 9))
        for r, m, similarity in pairs
        if similarity >= least
    ]
    assert len(expected) > 50
    assert_same_rows(
        similar_brand_names(*make_single_kitchen_feeds(spark, crowded_names), least),
        expected,
    )
