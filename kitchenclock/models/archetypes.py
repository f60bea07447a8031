"""Cluster listings into typical weekly opening patterns, such as breakfast, split shift or late night."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions.spans import hourly_profile, open_edges
from kitchenclock.operators.fetches import LISTING_KEY, get_current_menu_schedules
from kitchenclock.sources.storage import materialize
from kitchenclock.sources.versioned import VersionedTable

# k-means can converge to a poor local optimum, so keep the best of this many random initializations.
RANDOM_STARTS = 2


class ScheduleArchetypes:
    """Clusters listings by hourly profile. ``table`` stores each cluster's size and centroid."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "cluster_no int, listings bigint, mean_profile array<double>"
        self.table = VersionedTable(spark, f"{folder}/archetypes", schema)

    def fit(
        self, menu_feed: DataFrame, n_clusters: int = 8, seed: int = 0
    ) -> DataFrame:
        """Cluster the non-empty current menu schedules with k-means and save the clusters.

        Returns each listing's cluster_no and its squared distance to the centroid. Many listings have identical hours,
        so k-means runs on the distinct sets of open minutes, weighted by listing count.
        """
        current_schedules = get_current_menu_schedules(menu_feed).where(
            F.size("schedule") > 0
        )
        listings = materialize(
            current_schedules.select(
                *LISTING_KEY, open_edges("schedule").alias("edges")
            )
        )
        patterns = listings.groupBy("edges").agg(F.count("*").alias("listings"))
        clustered = _cluster_profiles(
            materialize(patterns.withColumn("profile", hourly_profile(F.col("edges")))),
            n_clusters,
            seed,
        )

        centroid = vector_to_array(
            Summarizer.mean(F.col("features"), F.col("listings").cast("double"))
        )
        self.table.replace(
            clustered.groupBy("cluster_no").agg(
                F.sum("listings").alias("listings"), centroid.alias("mean_profile")
            )
        )

        squared_diffs = F.zip_with(
            "profile", "mean_profile", lambda value, mean: F.pow(value - mean, 2)
        )
        distances = clustered.join(
            self.table.read().drop("listings"), "cluster_no"
        ).select(
            "edges",
            "cluster_no",
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
                "distance"
            ),
        )
        # With both sides materialized, Spark can broadcast the patterns if they are small or else split skewed keys.
        return listings.join(materialize(distances), "edges").drop("edges")


def _cluster_profiles(patterns: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add ``features``, the profile as a vector, and the assigned ``cluster_no``."""
    points = patterns.withColumn("features", array_to_vector(F.col("profile")))
    # MLlib's k-means fails with fewer than two distinct points.
    if not patterns.agg(F.min("profile") != F.max("profile")).first()[0]:
        return points.withColumn("cluster_no", F.lit(0))
    kmeans = KMeans(
        k=n_clusters, maxIter=100, weightCol="listings", predictionCol="cluster_no"
    )
    models = [kmeans.setSeed(seed + run).fit(points) for run in range(RANDOM_STARTS)]
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
