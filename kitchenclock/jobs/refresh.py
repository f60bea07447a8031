"""Incrementally refresh the stored report, at a cost proportional to the new data."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions.instants import epoch_period_index, utc_date, utc_hour_start
from kitchenclock.jobs.load_periods import EPOCH, get_load_times, loaded_in_periods
from kitchenclock.operators.fetches import (
    FEEDS,
    LISTING_KEY,
    extract_feed_windows,
    with_listing_key,
)
from kitchenclock.operators.reconcile import (
    COUNTED_REPORT_SCHEMA,
    REPORT_COLUMNS,
    count_windows,
    deduplicate_report,
    expand_copies,
    reconcile_stacked_counts,
    listing_key_columns,
)
from kitchenclock.operators.windows import NAME_COLUMNS
from kitchenclock.sources.inputs import Feeds
from kitchenclock.sources.storage import materialize
from kitchenclock.sources.versioned import VersionedTable

WINDOW_COLUMNS = ("feed", *NAME_COLUMNS, "day", "open_time", "close_time")
WINDOW_COUNTS_SCHEMA = (
    ", ".join(f"{column} string" for column in (*LISTING_KEY, *WINDOW_COLUMNS))
    + ", copies bigint"
)
INGESTED_SCHEMA = (
    "feed string, loaded_at timestamp, b_name string, vb_name string, "
    "windows array<struct<day:string,open_time:string,close_time:string>>, copies bigint, load_date date"
)

HOUR = timedelta(hours=1)
INCREMENT_TAG_PREFIX = "increment-"

# The job's state tables are read by whole date partitions or buckets, so Parquet column statistics would go unused.
DISABLE_PARQUET_STATS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


class IngestedRows:
    """Ingested feed rows, reduced to their windows and counted per feed and load hour.

    When a feed's row count for an hour has grown since the last run, that hour is reparsed and diffed against this
    table to produce the next increment. Each row is therefore counted exactly once, including late arrivals, rows
    sharing a load timestamp and exact duplicates. Old hours may be deleted from a feed in full, but no other deletes
    are supported.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = VersionedTable(
            spark,
            f"{base_path}/intake",
            INGESTED_SCHEMA,
            partition_by="load_date",
            write_options=DISABLE_PARQUET_STATS_OPTIONS,
        )
        self.sizes = VersionedTable(
            spark, f"{base_path}/hour_sizes", "feed string, hour bigint, copies bigint"
        )

    def take_in(self, feeds: Feeds) -> None:
        loaded_at = F.col("loaded_at")
        load_hours_df = get_load_times(feeds).select(
            "feed", epoch_period_index(loaded_at, HOUR).alias("hour")
        )
        # One row per feed and hour, so this stays small regardless of feed size.
        hourly_counts_df = materialize(count_windows(load_hours_df))
        changed_hours = _find_new_rows(hourly_counts_df, self.sizes.read()).collect()
        if not changed_hours:
            return
        rule_filter, menu_filter = (
            loaded_in_periods(
                (row.hour for row in changed_hours if row.feed == feed), HOUR
            )
            for feed in FEEDS
        )
        source_df = extract_feed_windows(
            feeds.rule.where(rule_filter), feeds.menu.where(menu_filter), "loaded_at"
        )
        load_time_columns = {
            "loaded_at": utc_hour_start(loaded_at),
            "load_date": utc_date(loaded_at),
        }
        ingested_df = self.table.read_parts(
            (EPOCH + row.hour * HOUR).date() for row in changed_hours
        )
        increment_df = _find_new_rows(
            source_df.withColumns({**load_time_columns, "copies": F.lit(1)}),
            ingested_df,
        )
        self.table.append(
            increment_df.hint("rebalance", "load_date"),
            f"{INCREMENT_TAG_PREFIX}{_get_last_increment(self.table) + 1}",
        )
        # Safe to retry: if the run fails before this write, the next run reprocesses the same hours and finds no new rows.
        self.sizes.replace(hourly_counts_df)


class WindowCounts:
    """Cumulative publication count for each window, which is the only historical state the report needs."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = VersionedTable(
            spark,
            f"{base_path}/window_counts",
            WINDOW_COUNTS_SCHEMA,
            keys=LISTING_KEY,
            write_options=DISABLE_PARQUET_STATS_OPTIONS,
        )

    def add(self, counts_df: DataFrame, tag: str) -> None:
        """Add stored or cached windows' ``copies`` to the totals. No-op if the last write had the same tag."""
        self.add_lists(_to_window_arrays(counts_df), tag)

    def add_lists(self, lists: DataFrame, tag: str) -> None:
        """Like ``add``, for rows with a ``windows`` array. Rows are shuffled once, before being exploded and summed."""
        if not self.table.has(tag):
            lists = lists.where(F.size("windows") > 0).select(
                "feed", *NAME_COLUMNS, "windows", "copies"
            )
            combined_df = _to_window_arrays(
                self.table.read_keys(with_listing_key(lists))
            ).unionByName(lists)
            self.table.upsert(
                with_listing_key(combined_df), tag, per_bucket=_aggregate_window_counts
            )

    def touched_report(self, tag: str) -> DataFrame:
        """Return the counted report for the listings updated by ``tag``, using cumulative counts as of that tag."""
        return reconcile_stacked_counts(self.table.read_written(tag))


class IncrementalReport:
    """The main report, stored as distinct rows with a ``copies`` count and refreshed incrementally per listing."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.intake = IngestedRows(spark, base_path)
        self.counts = WindowCounts(spark, base_path)
        schema = f"slug string, brand string, {COUNTED_REPORT_SCHEMA}"
        self.table = VersionedTable(
            spark, f"{base_path}/counted_report", schema, keys=LISTING_KEY
        )

    def refresh(
        self,
        rule_feed: DataFrame,
        menu_feed: DataFrame,
        loaded_before: datetime | None = None,
    ) -> DataFrame:
        """Ingest feed rows added since the last refresh, optionally only those loaded before ``loaded_before``.

        Returns the report rows whose count changed, with ``copies_before`` and ``copies_after``. Counts can decrease:
        a window's 'Unknown' row is removed once a matching window arrives in the other feed.
        """
        feeds = Feeds(rule_feed, menu_feed)
        self.intake.take_in(
            feeds
            if loaded_before is None
            else feeds.where(F.col("loaded_at") < F.lit(loaded_before))
        )

        previous_version = self.table.head()
        written_dfs = []
        # An interrupted refresh may have left an earlier increment ingested but not yet applied to the report.
        for increment_index in range(
            _get_last_increment(self.table), _get_last_increment(self.intake.table)
        ):
            tag = f"{INCREMENT_TAG_PREFIX}{increment_index + 1}"
            self.counts.add_lists(self.intake.table.read_written(tag), tag)
            report_df = self.counts.touched_report(tag).select(
                *listing_key_columns(), "*"
            )
            self.table.upsert(report_df, tag, per_bucket=_aggregate_report_counts)
            written_dfs.append(self.table.read_written(tag))
        upserted_df = reduce(DataFrame.unionByName, written_dfs, self.table.no_rows())
        # A single upsert holds all current rows for its listings. With several, later ones may overwrite earlier rows.
        after_df = (
            self.table.read_keys(upserted_df) if len(written_dfs) > 1 else upserted_df
        )
        return _compute_report_delta(
            self.table.read_keys(upserted_df, as_of=previous_version), after_df
        )

    def read(self, ordered: bool = False) -> DataFrame:
        """Return the report over all ingested feed rows, with each row repeated ``copies`` times."""
        return expand_copies(self.table.read(), ordered)


def _get_last_increment(table: VersionedTable) -> int:
    return int((table.last_tag() or "0").removeprefix(INCREMENT_TAG_PREFIX))


def _to_window_arrays(counts_df: DataFrame) -> DataFrame:
    return counts_df.select(
        "feed",
        *NAME_COLUMNS,
        F.array(F.struct("day", "open_time", "close_time")).alias("windows"),
        "copies",
    )


def _aggregate_window_counts(lists: DataFrame) -> DataFrame:
    # Sort before exploding, while there are few rows. This clusters identical windows and makes the write's sort cheap.
    windows_df = lists.sortWithinPartitions(*LISTING_KEY).select(
        "*", F.inline("windows")
    )
    return with_listing_key(
        windows_df.groupBy("bucket", *WINDOW_COLUMNS).agg(
            F.sum("copies").alias("copies")
        )
    )


def _aggregate_report_counts(counted: DataFrame) -> DataFrame:
    return deduplicate_report(counted, "bucket").select(*listing_key_columns(), "*")


def _find_new_rows(source_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Return rows with a higher count in ``source_df`` than in ``ingested_df``, with the difference as ``copies``."""
    signed_counts_df = source_df.unionByName(
        ingested_df.select(*source_df.columns).withColumn("copies", -F.col("copies"))
    )
    return (
        signed_counts_df.groupBy(*source_df.drop("copies").columns)
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 0")
    )


def _compute_report_delta(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    count_columns = ("copies_before", "copies_after")
    return (
        before_df.withColumnRenamed("copies", "copies_before")
        .unionByName(
            after_df.withColumnRenamed("copies", "copies_after"),
            allowMissingColumns=True,
        )
        .groupBy(*REPORT_COLUMNS)
        .agg(*(F.zeroifnull(F.sum(column)).alias(column) for column in count_columns))
        .where("copies_before != copies_after")
    )
