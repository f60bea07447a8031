"""Summaries of the main report. Counted report rows are weighted by ``copies`` and never expanded into duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenclock.functions.aggregates import sum_where
from kitchenclock.functions.clock import clock_diff_minutes, wrap_at_midnight
from kitchenclock.functions.labels import (
    DEFAULT_TOLERANCE_MINUTES,
    IN_RANGE,
    OUT_OF_RANGE,
    UNKNOWN,
)
from kitchenclock.operators.reconcile import (
    REPORT_COLUMNS,
    deduplicate_report,
    label_counts,
)
from kitchenclock.sources.storage import materialize

TOLERANCE_SWEEP_MINUTES = (0, 1, 5, 10, 15, 30, 60)


def _edge_diff_minutes(edge: str) -> Column:
    return clock_diff_minutes(f"rule_{edge}_time", f"menu_{edge}_time")


def _with_edge_diffs(counted_report: DataFrame) -> DataFrame:
    """Explode to one row per edge ('open' or 'close') where both feeds have a valid time, adding diff_minutes."""
    diffs = F.create_map(
        F.lit("open"),
        _edge_diff_minutes("open"),
        F.lit("close"),
        _edge_diff_minutes("close"),
    )
    return counted_report.select(
        "*", F.explode(diffs).alias("edge", "diff_minutes")
    ).where("diff_minutes IS NOT NULL")


def clock_gaps(
    counted_report: DataFrame, tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES
) -> DataFrame:
    """Return a histogram of rule time minus menu time for each edge, without wrapping at midnight."""
    gap = F.abs("diff_minutes")
    return (
        _with_edge_diffs(counted_report)
        .groupBy("edge", "diff_minutes")
        .agg(
            gap.alias("gap_minutes"),
            (gap <= tolerance_minutes).alias("within_tolerance"),
            F.sum("copies").alias("report_rows"),
        )
    )


def gap_quantiles(
    counted_report: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute quantiles of the non-zero gaps per weekday and edge.

    There are only 1439 possible gap values, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    window_spec = Window.partitionBy("day", "edge")
    quantiles = [
        F.min(
            F.when(F.col("up_to") * 100 >= F.col("total") * percentile, F.col("gap"))
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    return (
        _with_edge_diffs(counted_report)
        .where("diff_minutes != 0")
        .groupBy("day", "edge", F.abs("diff_minutes").alias("gap"))
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {
                "up_to": F.sum("copies").over(window_spec.orderBy("gap")),
                "total": F.sum("copies").over(window_spec),
            }
        )
        .groupBy("day", "edge")
        .agg(F.sum("copies").alias("gaps"), *quantiles)
    )


def tolerance_sweep(
    counted_report: DataFrame, tolerances: Sequence[int] = TOLERANCE_SWEEP_MINUTES
) -> DataFrame:
    """Count labels for each tolerance, with and without wrapping at midnight, in a single pass."""
    label = F.col("is_out_of_range")
    open_diff = F.col("open_diff")
    close_diff = F.col("close_diff")

    def max_abs_gap(open_gap: Column, close_gap: Column) -> Column:
        return F.when(
            open_gap.isNotNull() & close_gap.isNotNull(),
            F.greatest(F.abs(open_gap), F.abs(close_gap)),
        )

    def count_labels(tolerance: int, wrap: bool) -> Column:
        is_mismatch = (label != IN_RANGE) & (label != UNKNOWN)
        within_tolerance = F.coalesce(
            F.col("wrapped_gap" if wrap else "gap") <= tolerance, F.lit(False)
        )
        return F.struct(
            F.lit(tolerance).alias("tolerance_minutes"),
            F.lit(wrap).alias("wrap_midnight"),
            sum_where(label == IN_RANGE, "copies").alias("in_range_rows"),
            sum_where(is_mismatch & within_tolerance, "copies").alias("near_rows"),
            sum_where(is_mismatch & ~within_tolerance, "copies").alias(
                "out_of_range_rows"
            ),
            sum_where(label == UNKNOWN, "copies").alias("unknown_rows"),
        )

    histogram = (
        counted_report.withColumns(
            {
                "open_diff": _edge_diff_minutes("open"),
                "close_diff": _edge_diff_minutes("close"),
            }
        )
        .groupBy(
            label,
            max_abs_gap(open_diff, close_diff).alias("gap"),
            max_abs_gap(
                wrap_at_midnight(open_diff), wrap_at_midnight(close_diff)
            ).alias("wrapped_gap"),
        )
        .agg(F.sum("copies").alias("copies"))
    )
    counts_per_setting = F.array(
        *(
            count_labels(tolerance, wrap)
            for tolerance in tolerances
            for wrap in (False, True)
        )
    )
    return histogram.agg(counts_per_setting.alias("settings")).select(
        F.inline("settings")
    )


def label_rollup(counted_report: DataFrame, kitchens: DataFrame) -> DataFrame:
    """Count labels over a cube of metro area and weekday; ``grain`` identifies the grouping set."""
    per_kitchen = counted_report.groupBy(F.col("rule_slug").alias("b_name"), "day").agg(
        *label_counts()
    )
    grain = F.get(
        F.lit(["metro_day", "metro", "day", "all"]), F.grouping_id().cast("int")
    )
    count_columns = per_kitchen.columns[2:]
    return (
        per_kitchen.join(kitchens.select("b_name", "metro_id"), "b_name", "left")
        .cube("metro_id", "day")
        .agg(
            grain.alias("grain"),
            *(F.sum(column).alias(column) for column in count_columns),
        )
        .select("grain", "metro_id", "day", *count_columns)
    )


def brand_scorecard(counted_report: DataFrame) -> DataFrame:
    """Rank brands by their number of kitchens with an 'Out of Range' row. Ties share a rank."""
    label = F.col("is_out_of_range")
    brands = materialize(
        counted_report.where(F.col("virtual_restaurant_name").isNotNull())
        .groupBy(F.lower("virtual_restaurant_name").alias("brand"), "rule_slug")
        .agg(
            F.sum("copies").alias("copies"),
            sum_where(label == OUT_OF_RANGE, "copies").alias("mismatched"),
            sum_where(label != UNKNOWN, "copies").alias("compared"),
        )
        .groupBy("brand")
        .agg(
            F.sum("copies").alias("report_rows"),
            F.count("rule_slug").alias("kitchens"),
            F.count(F.when(F.col("mismatched") > 0, F.col("rule_slug"))).alias(
                "mismatched_kitchens"
            ),
            F.try_divide(F.sum("mismatched"), F.sum("compared")).alias("mismatch_rate"),
        )
    )
    # The unpartitioned window runs in one task, so rank only the distinct scores: at most sqrt(2n) + 1 for n listings.
    cumulative_count = F.sum("count").over(
        Window.orderBy(F.desc("mismatched_kitchens"))
    )
    score_counts = brands.groupBy("mismatched_kitchens").count()
    ranks = score_counts.select(
        "mismatched_kitchens",
        (cumulative_count - F.col("count") + 1).alias("brand_rank"),
    )
    return brands.join(ranks, "mismatched_kitchens").select(
        *brands.columns, "brand_rank"
    )


def audit_sample(
    counted_report: DataFrame, rows_per_label: int = 200, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``rows_per_label`` distinct report rows, chosen uniformly within each label.

    The rows with the smallest seeded hash are selected, so the sample is independent of input order and partitioning.
    Spark applies the per-label limit within each partition before the shuffle.
    """
    distinct_rows = deduplicate_report(counted_report).drop("copies")
    row_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(*REPORT_COLUMNS)))
    window_spec = Window.partitionBy("is_out_of_range").orderBy(
        row_hash, *REPORT_COLUMNS
    )
    label_sizes = distinct_rows.groupBy("is_out_of_range").agg(
        F.count("*").alias("label_rows")
    )
    return (
        distinct_rows.withColumn("place", F.row_number().over(window_spec))
        .where(F.col("place") <= rows_per_label)
        .join(label_sizes, "is_out_of_range")
        .select(*REPORT_COLUMNS, "label_rows")
    )
