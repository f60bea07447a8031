"""Tests for the models, using held-out data and synthetic cases."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kitchenclock import read_feeds
from kitchenclock.models import mismatch_risk
from kitchenclock.models.archetypes import ScheduleArchetypes
from kitchenclock.models.unusual import find_unusual_schedules
from kitchenclock.operators.fetches import extract_feed_schedules
from kitchenclock.plans import learned
from kitchenclock.plans.catalog import load_duckdb_sql
from tests.builders import (
    at,
    make_daily_windows,
    feed,
    fetch,
    make_menu_response,
    make_rule_response,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_archetype_clusters_are_compact_and_match_stored_centroids(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    open_minutes_sql = load_duckdb_sql("listing_minutes")
    hourly_sql = f"SELECT slug, brand, minute // 60, count(*) FROM ({open_minutes_sql}) WHERE on_menu GROUP BY ALL"
    profiles = defaultdict(lambda: np.zeros(168))
    for slug, brand, hour, minutes in collect_rows(run_sql(data_dir, hourly_sql)):
        profiles[slug, brand][hour] = minutes / 60

    result = learned.schedule_archetypes(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in result) == sorted(profiles)
    points = np.array([profiles[row[:2]] for row in result])
    clusters = np.array([row.cluster_no for row in result])
    centroids = {
        cluster: points[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    distances = np.array([row.distance for row in result])
    assert set(centroids) <= set(range(8))
    assert distances == pytest.approx(
        ((points - [centroids[cluster] for cluster in clusters]) ** 2).sum(axis=1),
        abs=1e-9,
    )

    min_distances = np.min(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert (min_distances < distances - 1e-9).mean() <= 0.01
    assert distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    for archetype in ScheduleArchetypes(spark, str(tmp_path)).table.read().collect():
        assert archetype.listings == (clusters == archetype.cluster_no).sum()
        assert archetype.mean_profile == pytest.approx(centroids[archetype.cluster_no])


def test_archetypes_handle_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    single_shift = make_menu_response("monday 09:00 17:00")
    split_shift = make_menu_response("monday 09:00 12:00", "monday 12:00 17:00")
    menu_feed = feed(
        spark,
        fetch(1, single_shift, "a"),
        fetch(2, split_shift, "b"),
        fetch(3, make_menu_response(), "closed"),
    )
    assignments_df = ScheduleArchetypes(spark, str(tmp_path)).fit(menu_feed)
    assert_same_rows(assignments_df, [("a", "brand", 0, 0.0), ("b", "brand", 0, 0.0)])


def test_match_model_ranks_held_out_reviews(spark, sample_dir):
    predictions = learned.listing_match_model(spark, sample_dir).collect()
    training_filter = "same_store IS NOT NULL AND reviewed_at < '2024-03-25'"
    held_out_sql = (
        f"SELECT review_id FROM match_reviews WHERE ({training_filter}) IS NOT TRUE"
    )
    assert sorted(row[:1] for row in predictions) == sorted(
        collect_rows(run_sql(sample_dir, held_out_sql))
    )
    positive_scores = [row.match_probability for row in predictions if row.same_store]
    negative_scores = [
        row.match_probability for row in predictions if row.same_store is False
    ]
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.9
    assert all(
        row.predicted_same == (row.match_probability >= 0.5) for row in predictions
    )


def review(review_id, names, same_store, hour):
    return review_id, *names, same_store, None if hour is None else at(hour)


def test_match_model_resolves_slug_renames_and_scores_null_or_empty_names(
    spark, tmp_path
):
    training_rows = []
    for i in range(30):
        slug, brand = f"kitchen-{i}", f"Tacos {i}"
        pairs = [
            (slug, brand, *other)
            for other in [(slug.upper(), brand), (slug, "Pies"), (f"diner-{i}", brand)]
        ]
        training_rows += [
            review(i * 3 + pair_index, names, pair_index == 0, 1)
            for pair_index, names in enumerate(pairs)
        ]
    renamed = ("Old_Name", "Soup", "new-name", "soup")
    unrelated = ("other-name", "Soup", "new-name", "soup")
    scoring_rows = [
        review(100, renamed, None, None),
        review(101, renamed, False, 600),
        review(102, unrelated, True, None),
    ]
    scoring_rows += [
        review(103, [None] * 4, None, 1),
        review(104, [""] * 4, None, None),
    ]
    renames = [(1, "old-name", "mid-name", at(0)), (2, "mid-name", "new-name", at(1))]
    data_dir = write_tables(
        tmp_path, match_reviews=training_rows + scoring_rows, slug_renames=renames
    )

    scores = {
        row.review_id: row.match_probability
        for row in learned.listing_match_model(spark, data_dir).collect()
    }
    assert sorted(scores) == [100, 101, 102, 103, 104] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[100] == scores[101] > 0.5 > scores[102]


def test_match_model_returns_neutral_probability_when_trained_on_one_class(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        match_reviews=[review(1, "abab", True, 1), review(2, "abcd", False, 600)],
    )
    for _ in range(2):
        assert_same_rows(
            learned.listing_match_model(spark, data_dir, str(tmp_path)),
            [(2, 0.5, True, False)],
        )
    assert len(list(tmp_path.glob("listing_match_model/*"))) == 2


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_risk_model_labels_match_ground_truth(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")

    def build_mismatch_sql(cutoff_date: str) -> str:
        template = "last(schedule ORDER BY fetched_at, fetch_id) FILTER (feed = '{}' AND fetched_at < '{}')"
        return f"{template.format('rule', cutoff_date)} != {template.format('menu', cutoff_date)}"

    expected_sql = f"""
        SELECT slug, brand, {build_mismatch_sql("2024-03-25")} AS at_cutoff, {build_mismatch_sql("2024-04-01")}
        FROM ({load_duckdb_sql("fetch_schedules")}) GROUP BY ALL HAVING at_cutoff IS NOT NULL"""
    result = learned.mismatch_risk_model(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("risk"), run_sql(data_dir, expected_sql))
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


def test_risk_model_beats_persistence_baseline_without_data_leakage(
    spark, tmp_path, sample_dir
):
    result = learned.mismatch_risk_model(spark, sample_dir).collect()
    brier_score = np.mean([(row.risk - row.mismatched_later) ** 2 for row in result])
    assert brier_score < 0.95 * np.mean(
        [row.mismatched_now != row.mismatched_later for row in result]
    )

    cutoff = learned.DEFAULT_CUTOFF
    model_path = str(tmp_path / "model")
    pre_cutoff_df = extract_feed_schedules(
        *read_feeds(spark, sample_dir).where(F.col("fetched_at") < cutoff)
    )
    mismatch_risk.train_risk_model(pre_cutoff_df, cutoff, model_path)
    expected_risks = {
        row[:2]: row.risk
        for row in mismatch_risk.forecast_risk(
            pre_cutoff_df, cutoff, model_path
        ).collect()
    }
    assert {row[:2]: row.risk for row in result} == pytest.approx(
        expected_risks, abs=1e-6
    )


def test_unusual_schedules_flags_injected_errors_without_false_positives(spark):
    dinner = make_daily_windows("17:00", "23:00")
    breakfast = make_daily_windows("05:00", "11:00")
    night = make_daily_windows("23:00", "06:00")
    listings = [
        (f"chain-{n}", "Chain", make_daily_windows("17:00", f"22:{n:02d}"))
        for n in range(60)
    ]
    listings += [
        (f"solo-{n}", f"Solo {n}", breakfast if n % 10 == 0 else dinner)
        for n in range(400)
    ]
    listings += [(f"owl-{n}", "Owl", night) for n in range(3)]
    listings += [("closed", "Chain", []), ("no-name", None, breakfast)]
    # Inject two errors: an AM/PM swap at one kitchen of a dinner chain, and a schedule that no other listing has.
    listings += [("swapped", "Chain", dinner), ("swapped", "Chain", breakfast)]
    listings += [("typo", "Lone", make_daily_windows("00:00", "17:00"))]
    menu_feed = feed(
        spark,
        *(
            fetch(n, make_menu_response(*hours), *names)
            for n, (*names, hours) in enumerate(listings)
        ),
    )
    rule_feed = feed(
        spark,
        fetch(1, make_rule_response(*breakfast), "swapped", "Chain"),
        fetch(2, None, "typo", "Lone"),
    )
    kitchens_df = table(
        spark,
        "kitchens",
        [(slug, 1, None) for slug in {slug for slug, *_ in listings} - {"typo"}],
    )

    flagged_df = find_unusual_schedules(rule_feed, menu_feed, kitchens_df)
    assert_same_rows(
        flagged_df.select(
            "feed",
            "slug",
            "metro_id",
            "usual_hours",
            "brand_share",
            "past_share",
            "platforms_agree",
        ),
        [
            ("menu", "swapped", 1, "..##....", 0.0, 0.0, True),
            ("menu", "typo", None, "######..", None, None, False),
        ],
    )
