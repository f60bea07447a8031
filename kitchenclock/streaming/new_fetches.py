"""Deduplicate fetches across micro-batches, regardless of how late or how often duplicates arrive."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions.instants import utc_date
from kitchenclock.operators.fetches import FETCH_KEY
from kitchenclock.sources.versioned import VersionedTable
from kitchenclock.streaming.base import StreamingJob, cached


class SeenFetchStore:
    """Stores one record per distinct fetch that a job has seen, optionally with extra columns.

    Duplicates share the same ``fetched_at``, so the table is partitioned by its UTC date and each micro-batch reads
    only the partitions for its own dates.
    """

    def __init__(self, job: StreamingJob, *extra_columns: str):
        schema = ", ".join(
            ["feed string, fetch_id bigint", *extra_columns, "fetch_date date"]
        )
        self.table = VersionedTable(
            job.spark, f"{job.table.path}_seen", schema, partition_by="fetch_date"
        )

    def add(self, fetches_df: DataFrame, tag: str) -> DataFrame:
        """Store the unseen fetches of a deduplicated batch and return their records. Idempotent for a given tag."""
        if not self.table.has(tag):
            new_df = fetches_df.join(
                self.around(fetches_df).select(*FETCH_KEY), FETCH_KEY, "left_anti"
            )
            dated_df = new_df.withColumn("fetch_date", utc_date(F.col("fetched_at")))
            self.table.append(dated_df.hint("rebalance", "fetch_date"), tag)
        return self.table.read_written(tag)

    def around(
        self, fetches_df: DataFrame, within: timedelta = timedelta(0)
    ) -> DataFrame:
        """Read the date partitions that overlap ``fetched_at`` +/- ``within`` for any of the given fetches."""
        within_micros = within // timedelta(microseconds=1)
        date_bounds = (
            utc_date(F.timestamp_micros(F.unix_micros("fetched_at") + offset))
            for offset in (-within_micros, within_micros)
        )
        dates = (
            fetches_df.select(F.explode(F.sequence(*date_bounds))).distinct().collect()
        )
        return self.table.read_parts(date for (date,) in dates)


class DeduplicatingFetchJob(StreamingJob):
    """Base class for jobs that process each fetch once. ``stream`` must include feed, fetch_id and fetched_at."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = SeenFetchStore(self)

    @abstractmethod
    def result_for(self, new_df: DataFrame) -> DataFrame:
        """Return the rows to write for fetches not seen in any earlier micro-batch."""

    def write_batch(self, batch: DataFrame, tag: str) -> None:
        # Unlike streaming dropDuplicates, the batch version aggregates map-side, so fewer duplicates are shuffled.
        with cached(batch.dropDuplicates(FETCH_KEY)) as deduped_df:
            new_df = (
                self.seen.add(deduped_df, tag)
                .select(*FETCH_KEY)
                .join(deduped_df, FETCH_KEY)
            )
            super().write_batch(self.result_for(new_df), tag)
