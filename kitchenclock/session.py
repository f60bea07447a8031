"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Schedules are small in shuffle bytes but expensive to process, so avoid coalescing partitions too aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The report is partitioned by label. One concurrent writer per label avoids a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Most jobs share the same extraction logic; caching its generated code avoids recompiling it for each job.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("kitchenclock").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use for compute-heavy stages whose input is small in bytes."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
