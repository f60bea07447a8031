"""Scalability tests for physical plan structure and the distribution of skewed keys across partitions."""

import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from kitchenclock import counted_report, hours_mismatch_report, read_feeds
from kitchenclock.jobs.load_periods import loaded_in_periods
from kitchenclock.jobs.refresh import IncrementalReport
from kitchenclock.operators.current import brand_standard_hours
from kitchenclock.operators.fetches import (
    extract_feed_schedules,
    menu_schedules,
    extract_rule_schedules,
)
from kitchenclock.operators.history import as_of_comparison, change_propagation_lag
from kitchenclock.plans.catalog import get_named_queries
from kitchenclock.streaming.comparison import FetchPairStream
from tests.builders import at, feed, fetch, make_menu_response, make_rule_response
from tests.comparing import NO_COALESCE_CONF, collect_rows, settings

QUERIES = get_named_queries()
STATELESS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if not query.__module__.endswith(("stored", "streams", "learned"))
]
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    **NO_COALESCE_CONF,
}
RULE = make_rule_response("monday 09:00 17:00")
MENU = make_menu_response("monday 09:00 17:00")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        size
        for _, size in collect_rows(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_polled_feed(
    spark, num_fetches: int, response: str, slug: str = "'k'"
) -> DataFrame:
    """Build a single-brand feed in which all fetches have the same timestamp."""
    columns = (
        "id AS fetch_id",
        f"{slug} AS b_name",
        "'Brand' AS vb_name",
        "timestamp_seconds(0) AS fetched_at",
    )
    return (
        spark.range(num_fetches)
        .selectExpr(*columns)
        .withColumn("response", F.lit(response))
    )


@pytest.mark.parametrize("name", STATELESS_QUERIES)
def test_plans_avoid_cross_joins_and_repeated_response_parsing(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    parse_calls = re.findall(r"parseJson\(|ArrowEvalPython.*response#", plan)
    assert len(parse_calls) <= len(re.findall(r"FileScan .*response#", plan))


def test_report_prunes_columns_and_aggregates_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(hours_mismatch_report(*read_feeds(spark, sample_dir)))
    assert (
        plan.count("ReadSchema: struct<b_name:string,vb_name:string,response:string>")
        == 2
    )
    partial_agg_subplans = re.findall(r"partial_count.*?FileScan", plan, re.DOTALL)
    assert len(partial_agg_subplans) == 2 and not any(
        "Exchange" in subplan for subplan in partial_agg_subplans
    )
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "paired_shift_report",
        "open_minutes_overlap",
        "weekly_open_spans",
        "catalog_agreement",
    ],
)
def test_current_hours_comparison_shuffles_each_feed_once(spark, sample_dir, name):
    assert get_physical_plan(QUERIES[name](spark, sample_dir)).count("Exchange") == 2


@pytest.mark.parametrize("name", ["audit_sample", "worst_listings_per_metro"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES[name](spark, sample_dir)),
    )


def test_load_period_filter_is_pushed_down_to_scan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            extract_feed_schedules(
                *read_feeds(spark, sample_dir).where(
                    loaded_in_periods([1, 5], timedelta(hours=1))
                )
            )
        )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(loaded_at.*LessThan\(loaded_at",
                plan,
            )
        )
        == 2
    )


def test_counted_report_counts_billions_of_rows_without_materializing_them(spark):
    counted_df = counted_report(
        make_polled_feed(spark, 100_000, RULE), make_polled_feed(spark, 100_000, MENU)
    )
    assert collect_rows(counted_df.select("is_out_of_range", "copies")) == [
        ("In Range", 10**10)
    ]


@pytest.mark.parametrize("ordered", [True, False])
def test_report_distributes_skewed_listing_and_day_across_partitions(spark, ordered):
    report_df = hours_mismatch_report(
        make_polled_feed(spark, 2001, RULE),
        make_polled_feed(spark, 2001, MENU),
        ordered=ordered,
    )
    with settings(spark, NO_COALESCE_CONF):
        assert max_partition_fraction(report_df) < 0.25
    assert report_df.count() == 2001 * 2001


def test_as_of_comparison_distributes_skewed_listing_across_partitions(spark):
    with settings(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}):
        comparison_df = as_of_comparison(
            make_polled_feed(spark, 30_000, RULE), make_polled_feed(spark, 60_000, MENU)
        )
        assert max_partition_fraction(comparison_df) < 0.2
        match_counts_df = comparison_df.groupBy("feed", "other_fetch_id").count()
        assert sorted(collect_rows(match_counts_df)) == [
            ("menu", 29_999, 60_000),
            ("rule", 59_999, 30_000),
        ]


def test_change_propagation_lag_parses_each_response_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feeds = make_polled_feed(spark, 500, RULE, slug="string(id % 7)"), make_polled_feed(
        spark, 3000, MENU
    )
    change_propagation_lag(
        *(df.mapInArrow(count_reads, df.schema) for df in feeds)
    ).collect()
    assert rows_read.value == 3500


def test_opening_calendar_has_no_blocking_operators_after_explode(spark, sample_dir):
    plan_after_explode, explode_expr, _ = get_physical_plan(
        QUERIES["opening_calendar"](spark, sample_dir)
    ).partition("inline(spans")
    assert explode_expr and not re.search(
        "Sort|Window|Aggregate|Exchange", plan_after_explode
    )


def test_latest_report_shuffles_once_per_feed_and_once_to_sort(spark, sample_dir):
    assert (
        get_physical_plan(QUERIES["latest_mismatch_report"](spark, sample_dir)).count(
            "Exchange"
        )
        == 3
    )


def test_refresh_aggregates_within_buckets_and_looks_up_only_previous_rows(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = {}
    original_save = DataFrameWriter.save

    def count_shuffles(writer, path, **options):
        shuffle_counts[Path(path).parent.name] = get_physical_plan(writer._df).count(
            "Exchange"
        )
        original_save(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", count_shuffles)
    rule_feed = feed(spark, fetch(1, RULE), fetch(2, RULE), fetch(3, RULE, "untouched"))
    menu_feed = feed(
        spark,
        fetch(1, MENU),
        fetch(10, MENU, name="BRAND"),
        fetch(11, make_menu_response(), "untouched"),
    )
    job = IncrementalReport(spark, str(tmp_path))
    with settings(spark, CLUSTER_LIKE_CONF):
        job.refresh(rule_feed, menu_feed, loaded_before=at(10))
        assert (shuffle_counts["window_counts"], shuffle_counts["counted_report"]) == (
            1,
            3,
        )
        changes_df = job.refresh(rule_feed, menu_feed)
        assert get_physical_plan(changes_df).count("Join") == 1
        assert collect_rows(
            changes_df.select("rule_slug", "copies_before", "copies_after")
        ) == [("k", 2, 4)]
    assert collect_rows(
        job.table.read_written(job.table.last_tag()).select("slug", "copies")
    ) == [("k", 4)]


def test_payload_shapes_are_aggregated_before_python_udf(spark, sample_dir):
    udf_subplan = get_physical_plan(
        QUERIES["payload_shape_drift"](spark, sample_dir)
    ).partition("ArrowEvalPython")[2]
    assert re.match(r".*\n.*HashAggregate\(keys=\[feed#\d+, skeleton#", udf_subplan)


def test_brand_standard_hours_uses_skew_join_when_broadcast_is_disabled(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = brand_standard_hours(
            make_polled_feed(spark, 20_000, RULE, slug="string(id)"),
            make_polled_feed(spark, 0, MENU),
        )
        assert len(result_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(result_df)


def test_fetch_pairs_distribute_skewed_listing_and_hour_across_partitions(
    spark, tmp_path
):
    rule_df = extract_rule_schedules(make_polled_feed(spark, 2, RULE))
    menu_df = menu_schedules(make_polled_feed(spark, 20_000, MENU))
    with settings(spark, CLUSTER_LIKE_CONF):
        pairs_df = FetchPairStream(spark, str(tmp_path)).pairs(rule_df, menu_df)
        partition_sizes = Counter(
            partition_id
            for *_, partition_id in collect_rows(
                pairs_df.withColumn("task", F.spark_partition_id())
            )
        )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) <= 20_000
