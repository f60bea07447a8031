"""Skew-resistant running aggregates over each listing's history.

A window partitioned by listing would send all fetches of a heavily polled listing to one task. Instead, the rows are
range-partitioned once, by listing and time, into evenly sized slices, and every scan processes each slice separately.
Only a listing that spans a partition boundary also needs a carry: the aggregate of its preceding or following slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenclock.operators.fetches import LISTING_KEY
from kitchenclock.session import get_shuffle_partitions
from kitchenclock.sources.storage import materialize

# Sort order for fetches in the union of both feeds.
MERGED_ORDER = ("fetched_at", "feed", "fetch_id")


@dataclass(frozen=True)
class Running:
    """An aggregate of ``value`` over the rows strictly before or after each row; null if there is no non-null value."""

    function: Literal["min", "max", "sum"]
    value: Column
    side: Literal["before", "after"]

    def aggregate(self, value: Column) -> Column:
        return F.call_function(self.function, value)

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Spark's unbounded-following frames take quadratic time; a preceding frame in reverse order takes linear time.
        direction = F.asc if self.side == "before" else F.desc
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merge(self, left: Column, right: Column) -> Column:
        if self.function == "sum":
            return F.coalesce(left + right, left, right)
        return (
            F.least(left, right) if self.function == "min" else F.greatest(left, right)
        )


@dataclass(frozen=True)
class Timeline:
    """All rows tagged with their ``slice``, plus the subset for listings that may span a partition boundary."""

    sliced: DataFrame
    crossing: DataFrame

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str] = MERGED_ORDER) -> "Timeline":
        """Range-partition rows that have a slug and a brand. Later scans must use an order consistent with this one.

        Partition boundaries are sampled, so ``df`` should be the result of an aggregation such as ``distinct``. Spark
        then samples the shuffle output instead of parsing the responses a second time.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        partitioned = df.repartitionByRange(*LISTING_KEY, *order_by)
        materialized = materialize(
            partitioned.withColumn("slice", F.spark_partition_id())
        )
        # A listing that spans a boundary is the first in some slice, so only one row per slice is broadcast.
        first_keys = (
            materialized.groupBy("slice")
            .agg(F.min(F.struct(*LISTING_KEY)).alias("first"))
            .select("first.*")
        )
        crossing = materialized.join(
            F.broadcast(first_keys), list(LISTING_KEY), "left_semi"
        )
        return cls(
            materialized.repartitionById(num_partitions, "slice"),
            crossing.repartitionById(num_partitions, "slice"),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a transformation that filters rows or adds columns."""
        return Timeline(func(self.sliced), func(self.crossing))

    def scan(
        self, keys: Sequence[str], order_by: Sequence[str], **columns: Running
    ) -> "Timeline":
        """Add running aggregates per listing key, optionally with feed. ``order_by`` must be a total order per key."""
        slice_keys = [*keys, "slice"]
        partial_aggs = (
            spec.aggregate(spec.value).alias(name) for name, spec in columns.items()
        )
        carry = F.struct(
            *(
                spec.over(F.col(name), keys, ["slice"]).alias(name)
                for name, spec in columns.items()
            )
        )
        # A slice has at most two boundary-spanning listings, so there are at most four carries per slice to broadcast.
        carries = F.broadcast(
            self.crossing.groupBy(*slice_keys)
            .agg(*partial_aggs)
            .select(*slice_keys, carry.alias("carry"))
        )
        local_aggs = {
            name: spec.over(spec.value, slice_keys, order_by)
            for name, spec in columns.items()
        }
        merged_aggs = [
            spec.merge(F.col(name), F.col("carry")[name]).alias(name)
            for name, spec in columns.items()
        ]

        def add_running_aggregates(df: DataFrame) -> DataFrame:
            return (
                df.withColumns(local_aggs)
                .join(carries, slice_keys, "left")
                .select(*df.columns, *merged_aggs)
            )

        return self.transform(add_running_aggregates)

    def rows(self) -> DataFrame:
        return self.sliced.drop("slice")
