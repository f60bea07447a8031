"""Test samples and sketch estimates against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kitchenclock import counted_report, read_feeds
from kitchenclock.jobs.sketches import DailySketches
from kitchenclock.operators.summaries import audit_sample
from kitchenclock.plans import report, stored
from kitchenclock.plans.catalog import load_duckdb_sql
from tests.builders import at
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_audit_sample_draws_distinct_rows_uniformly_per_label(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    distinct_rows = set(
        collect_rows(run_sql(data_dir, load_duckdb_sql("reconcile_hours")))
    )
    sample = collect_rows(report.audit_sample(spark, data_dir))
    assert (
        len(set(sample)) == len(sample) and {row[:9] for row in sample} <= distinct_rows
    )

    for label, size in Counter(row[8] for row in distinct_rows).items():
        population = [row for row in distinct_rows if row[8] == label]
        sampled_rows = [row for row in sample if row[8] == label]
        assert [row[9] for row in sampled_rows] == [size] * min(size, 200)
        for predicate in (
            lambda row: row[3] == "monday",
            lambda row: (row[1] or "") < "Q",
        ):
            expected_fraction = sum(map(predicate, population)) / size
            assert sum(map(predicate, sampled_rows)) / len(
                sampled_rows
            ) == pytest.approx(expected_fraction, abs=0.12)


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    feeds = read_feeds(spark, awkward_dir)
    sample = collect_rows(audit_sample(counted_report(*feeds), 20))
    assert_same_rows(
        audit_sample(
            counted_report(*(feed.union(feed).repartition(5) for feed in feeds)), 20
        ),
        sample,
    )
    assert set(collect_rows(audit_sample(counted_report(*feeds), 20, seed=1))) != set(
        sample
    )


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_sketch_estimates_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    fetches = run_sql(data_dir, load_duckdb_sql("fetch_schedules")).to_pylist()
    first_dates = {
        feed: min(row["fetch_date"] for row in fetches if row["feed"] == feed)
        for feed in ("rule", "menu")
    }
    distinct_values = defaultdict(lambda: (set(), set()))
    for row in fetches:
        feed, date = row["feed"], row["fetch_date"]
        for period in (
            ("day", date),
            ("week", date - timedelta(date.weekday())),
            ("all", first_dates[feed]),
        ):
            listings, schedules = distinct_values[feed, *period]
            listings.add((row["slug"], row["brand"]))
            schedules.add(str(row["schedule"]))

    estimates = collect_rows(stored.approx_distinct_listings(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(distinct_values)
    for row in estimates:
        assert row[3:] == pytest.approx(
            [len(values) for values in distinct_values[row[:3]]], rel=0.03, abs=1
        )


def test_sketches_do_not_double_count_overlapping_batches(spark, tmp_path, awkward_dir):
    feeds = read_feeds(spark, awkward_dir)
    job = DailySketches(spark, str(tmp_path))
    job.add(*feeds.where(F.col("loaded_at") < at(200)))
    job.add(*feeds.where(F.col("loaded_at") > at(20)))
    assert_same_rows(
        job.estimates(), stored.approx_distinct_listings(spark, awkward_dir)
    )
