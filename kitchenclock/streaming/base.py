"""Shared infrastructure for streaming jobs: file sources and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kitchenclock.sources.inputs import FEED_SCHEMA, Feeds
from kitchenclock.sources.storage import glob, make_dir
from kitchenclock.sources.versioned import VersionedTable

# Defaults, applied only to keys that are not already set on the session.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_BATCH_BYTES = 64 * 1024**3

_START_LOCK = Lock()


def read_feed_streams(
    spark: SparkSession, landing_folder: str, max_batch_bytes: int = DEFAULT_BATCH_BYTES
) -> Feeds:
    """Read both feeds as Parquet file streams from the ``feed=rule`` and ``feed=menu`` subfolders.

    ``max_batch_bytes`` is a soft limit per feed and micro-batch; remaining files are deferred to the next batch.
    """

    def read_stream(feed: str) -> DataFrame:
        folder = f"{landing_folder}/feed={feed}"
        make_dir(spark, folder)
        return (
            spark.readStream.schema(FEED_SCHEMA)
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(folder)
        )

    return Feeds(read_stream("rule"), read_stream("menu"))


class StreamingJob(ABC):
    """Base class for a streaming job that maintains a table. The checkpoint and table share one root folder.

    Subclasses declare the table. Each micro-batch is upserted if ``keys`` is set, and appended otherwise.
    """

    table_name: str
    schema: str
    keys: tuple[str, ...] = ()
    streamed_feeds: tuple[str, ...] = Feeds._fields

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.progress_folder = f"{folder}/{self.table_name}_progress"
        self.table = VersionedTable(
            spark, f"{folder}/{self.table_name}", self.schema, keys=self.keys
        )

    @abstractmethod
    def stream(self, feeds: Feeds) -> DataFrame:
        """Build the job's streaming DataFrame."""

    def write_batch(self, batch: DataFrame, tag: str) -> None:
        """Write one micro-batch of ``stream``. The commit to the output table under ``tag`` must be the last step."""
        if self.keys:
            self.table.upsert(batch, tag)
        else:
            self.table.append(batch, tag)

    def read(self) -> DataFrame:
        """Return the result for all rows processed so far."""
        return self.table.read()

    def start(self, feeds: Feeds, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at the ``every`` interval (e.g. '5 minutes') or else availableNow."""
        if self.table.last_tag() and not glob(
            self.spark, f"{self.progress_folder}/offsets/*"
        ):
            # Without the checkpoint, batch IDs would restart at 0 and new batches would be skipped as already written.
            raise FileNotFoundError(
                f"{self.table.path} has rows, but their progress in {self.progress_folder} is gone"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream(feeds)
            .writeStream.outputMode("update" if self.keys else "append")
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .foreachBatch(self._write_once)
        )
        return _start_with_defaults(writer, self.spark, STATE_STORE_CONF)

    def _write_once(self, batch: DataFrame, batch_id: int) -> None:
        last_tag = self.table.last_tag()
        if last_tag and batch_id <= int(last_tag.removeprefix("batch-")):
            # The previous run stopped after the table commit but before Spark's checkpoint commit.
            # The batch must still be evaluated to rebuild the streaming state.
            batch.write.format("noop").mode("append").save()
        else:
            self.write_batch(batch, f"batch-{batch_id}")


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for the duration of the context to avoid recomputing it on each read."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _start_with_defaults(
    writer: DataStreamWriter, spark: SparkSession, defaults: dict[str, str]
) -> StreamingQuery:
    """Start a query with defaults for unset config keys, then unset them. The query copies the config at startup."""
    with _START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
