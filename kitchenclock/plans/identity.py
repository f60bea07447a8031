"""Entity resolution queries for listings and kitchens with more than one name."""

from pyspark.sql import DataFrame, SparkSession

from kitchenclock.operators import identity, similarity
from kitchenclock.sources.inputs import read_feeds, read_table


def resolve_slug_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renamed slug to the kitchen's current slug."""
    return identity.resolve_slug_renames(read_table(spark, data_dir, "slug_renames"))


def reconcile_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current hours after resolving renamed slugs."""
    return identity.reconcile_across_renames(
        *read_feeds(spark, data_dir), read_table(spark, data_dir, "slug_renames")
    )


def kitchen_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all slugs that refer to the same kitchen."""
    link_tables = (
        read_table(spark, data_dir, name) for name in ("slug_renames", "match_reviews")
    )
    return identity.kitchen_identity_groups(*read_feeds(spark, data_dir), *link_tables)


def near_miss_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that fail to match only because of case, punctuation, spacing or a typo."""
    return similarity.near_miss_listings(*read_feeds(spark, data_dir))


def similar_brand_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar names on the menu platform for brands that appear only on the rule platform."""
    return similarity.similar_brand_names(*read_feeds(spark, data_dir))
