"""Test that skewed keys are distributed across partitions."""

from pyspark.sql import functions as F

from kitchenclock.llm.balanced import skew_aware_lookup_join, with_exclusive_prefix_sum
from kitchenclock.llm.documents import select_documents, summarize_documents
from tests.comparing import NO_COALESCE_CONF, assert_same_rows, settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_ROWS,
    documents,
    max_partition_fraction,
)

N_ROWS = 6000


def skewed_df(spark):
    """Return a DataFrame where half of the rows have a null key and each non-null key appears twice."""
    return spark.range(N_ROWS).selectExpr("id", "if(id % 2 = 1, id div 4, NULL) AS key")


def test_lookup_join_distributes_skewed_key_across_partitions(spark):
    df = skewed_df(spark)
    counts_df = df.groupBy("key").count().where("key IS DISTINCT FROM 0")
    with settings(spark, NO_COALESCE_CONF | NO_BROADCAST_CONF):
        joined_df = skew_aware_lookup_join(
            df, counts_df, "key", frequency="count", spread_by="id"
        )
        assert max_partition_fraction(joined_df) < 0.2
    expected = [
        (n, None if n in (1, 3) else 2 if n % 2 else 3000) for n in range(N_ROWS)
    ]
    assert_same_rows(joined_df.select("id", "count"), expected)


def test_select_documents_shuffles_each_side_once(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    with settings(spark, NO_BROADCAST_CONF):
        plan = (
            select_documents(docs_df, summarize_documents(docs_df))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Exchange") == 2


def test_prefix_sum_distributes_skewed_group_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        result_df = with_exclusive_prefix_sum(
            skewed_df(spark), "sum", F.col("id"), group_by=["key"], order_by=["id"]
        )
    assert max_partition_fraction(result_df) < 0.2
    expected = [
        (n, sum(range(n - n % 4 + 1 if n % 2 else 0, n, 2))) for n in range(N_ROWS)
    ]
    assert_same_rows(result_df.select("id", "sum"), expected)
