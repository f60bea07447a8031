"""Replay stored feeds through a streaming job to backfill its tables or inspect its output on historical data."""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenclock.jobs.load_periods import get_load_times, loaded_between
from kitchenclock.sources.inputs import Feeds
from kitchenclock.streaming.base import StreamingJob, read_feed_streams


def replay_feeds(job: StreamingJob, feeds: Feeds, deliveries: int = 3) -> DataFrame:
    """Write the unmodified rows to ``<table>_landing`` in batches ordered by load time, and return the job's result.

    Like a scheduled run, the job stops after each batch and resumes from its checkpoint for the next one.
    """
    if job.table.last_tag():
        raise FileExistsError(
            f"a replay must start from an empty table, but {job.table.path} has rows"
        )
    landing_folder = f"{job.folder}/{job.table_name}_landing"
    streams = read_feed_streams(job.spark, landing_folder)
    for start, end in pairwise(
        [None, *_compute_batch_boundaries(feeds, deliveries), None]
    ):
        for feed in job.streamed_feeds:
            batch_df = getattr(feeds, feed).where(loaded_between(start, end))
            batch_df.write.mode("append").parquet(f"{landing_folder}/feed={feed}")
        job.start(streams).awaitTermination()
    return job.read()


def _compute_batch_boundaries(feeds: Feeds, deliveries: int) -> list[datetime]:
    """Return the ``loaded_at`` timestamps that split the feeds into batches of roughly equal size."""
    if deliveries < 2:
        return []
    quantiles = [i / deliveries for i in range(1, deliveries)]
    epoch_seconds = (
        get_load_times(feeds)
        .agg(F.percentile_approx(F.unix_seconds("loaded_at"), quantiles, 100))
        .first()[0]
    )
    return [datetime.fromtimestamp(ts, UTC) for ts in sorted(set(epoch_seconds or ()))]
