"""Entity resolution for slugs that refer to the same kitchen."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenclock.operators.fetches import (
    LISTING_KEY,
    get_current_schedules,
    latest_per_feed_aggs,
    status_columns,
)
from kitchenclock.operators.graph import connected_components, resolve_successor_chains
from kitchenclock.sources.storage import materialize


def resolve_slug_renames(slug_renames: DataFrame) -> DataFrame:
    """Resolve each renamed slug to the kitchen's current slug, or flag that its renames run into a cycle.

    If a slug has several renames, the latest by renamed_at and then rename_id is used. No-op renames and rows with a
    null new_slug are ignored.
    """
    successors = (
        slug_renames.where(F.col("new_slug") != F.col("old_slug"))
        .groupBy(F.col("old_slug").alias("node"))
        .agg(
            F.max_by("new_slug", F.struct("renamed_at", "rename_id")).alias("successor")
        )
    )
    return resolve_successor_chains(successors).select(
        F.col("node").alias("slug"),
        F.col("end").alias("final_slug"),
        "hops",
        F.col("end").isNull().alias("loops"),
    )


def with_present_slug(
    df: DataFrame, column: str, resolved_renames: DataFrame
) -> DataFrame:
    """Replace each slug in ``column`` with its final slug from ``resolve_slug_renames``, if it has one."""
    joined = df.join(
        resolved_renames.select(F.col("slug").alias(column), "final_slug"),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("final_slug", column)).select(
        *df.columns
    )


def reconcile_across_renames(
    rule_feed: DataFrame, menu_feed: DataFrame, slug_renames: DataFrame
) -> DataFrame:
    """Compare current schedules by resolved slug, so that a listing still under an old slug matches across feeds."""
    source_schedules = get_current_schedules(rule_feed, menu_feed).withColumn(
        "source_slug", F.col("slug")
    )
    return (
        with_present_slug(source_schedules, "slug", resolve_slug_renames(slug_renames))
        .groupBy(*LISTING_KEY)
        .agg(
            F.count_distinct("source_slug").alias("source_slugs"),
            *latest_per_feed_aggs()
        )
        .select(*LISTING_KEY, "source_slugs", *status_columns())
    )


def kitchen_identity_groups(
    rule_feed: DataFrame,
    menu_feed: DataFrame,
    slug_renames: DataFrame,
    match_reviews: DataFrame,
) -> DataFrame:
    """Group every known slug with those linked to it by renames, confirmed reviews or a case-insensitive match.

    A group is identified by its smallest slug. Graph nodes are lower-cased slugs, so case variants need no edges.
    """
    renamed = slug_renames.select("old_slug", "new_slug")
    reviewed = match_reviews.select("rule_b_name", "menu_b_name")
    confirmed = match_reviews.where("same_store").select(*reviewed.columns)
    edges = renamed.union(confirmed).select(
        F.lower("old_slug").alias("a"), F.lower("new_slug").alias("b")
    )

    sources = (
        rule_feed.select("b_name"),
        menu_feed.select("b_name"),
        renamed,
        reviewed,
    )
    slugs_per_source = (
        source.select(F.explode(F.array(*source.columns)).alias("slug"))
        for source in sources
    )
    slugs = (
        reduce(lambda left, right: left.union(right), slugs_per_source)
        .dropna()
        .distinct()
    )
    members = materialize(
        slugs.withColumn("node", F.lower("slug"))
        .join(connected_components(edges), "node", "left")
        .select("slug", F.coalesce("component", "node").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("slug").alias("group_slug"), F.count("*").alias("group_size")
    )
    # With both sides materialized, Spark can split the skewed partition of a very large group.
    return members.join(materialize(groups), "component").drop("component")
