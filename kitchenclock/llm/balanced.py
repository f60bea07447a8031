"""Skew-resistant join and prefix sum that keep tasks balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenclock.session import get_shuffle_partitions
from kitchenclock.sources.storage import materialize


def skew_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *, frequency: str, spread_by: str
) -> DataFrame:
    """Left-join a materialized lookup table with one row per key, using null-safe equality.

    The lookup table's ``frequency`` column gives the number of rows with each key. A key is hot if it would fill more
    than a quarter of an average shuffle partition, so there are fewer than four hot keys per partition. Hot keys are
    broadcast, and their rows are salted with ``spread_by`` to avoid skew in the cold-key join. Cold keys are broadcast
    only if their stored size is within Spark's broadcast threshold.
    """
    total_rows = lookup_df.agg(F.sum(frequency)).first()[0] or 0
    is_hot = F.col(frequency) > total_rows / (
        4 * get_shuffle_partitions(df.sparkSession)
    )
    value = F.struct(*(name for name in lookup_df.columns if name != key))

    def salted_key(salt: Column) -> Column:
        return F.struct(F.col(key), salt.cast("long").alias("salt"))

    hot_df = lookup_df.where(is_hot).select(
        F.col(key).alias("hot_key"), value.alias("hot_value")
    )
    cold_df = lookup_df.where(~is_hot).select(
        salted_key(F.lit(None)).alias("cold_key"), value.alias("cold_value")
    )
    joined = df.join(
        F.broadcast(hot_df), F.col(key).eqNullSafe(F.col("hot_key")), "left"
    )
    salt = F.when(F.col("hot_value").isNotNull(), F.xxhash64(spread_by))
    joined = joined.join(cold_df, salted_key(salt) == F.col("cold_key"), "left")
    return joined.withColumn("found", F.coalesce("hot_value", "cold_value")).select(
        *df.columns, "found.*"
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    *,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of the same group. An amount of 1 gives a zero-based rank.

    Rows are range-partitioned evenly and materialized, and each partition is summed by its own task. Only a group that
    continues from the previous partition needs a carry, so at most one row per partition is broadcast.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    segment_key = F.struct("slice", *group_by)

    def exclusive_sum(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    totals = partitioned.groupBy("slice", *group_by).agg(F.sum(amount).alias("total"))
    carries = totals.select(
        segment_key.alias("stretch"),
        exclusive_sum(F.col("total"), group_by, ["slice"]).alias("carry"),
    )
    local_sums = partitioned.repartitionById(num_partitions, "slice").withColumn(
        output_col, exclusive_sum(amount, ["slice", *group_by], order_by)
    )
    joined = local_sums.join(
        F.broadcast(carries.where("carry != 0")),
        segment_key == F.col("stretch"),
        "left",
    )
    return joined.select(
        *df.columns, (F.col(output_col) + F.zeroifnull("carry")).alias(output_col)
    )
