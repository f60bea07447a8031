"""Queries for model training and inference."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.models import listing_match, mismatch_risk, unusual
from kitchenclock.models.archetypes import ScheduleArchetypes
from kitchenclock.operators.fetches import extract_feed_schedules
from kitchenclock.sources.inputs import read_feed, read_feeds, read_table
from kitchenclock.sources.storage import materialize, resolve_output_dir

# Time-based train/test split: models are trained on data known before this timestamp and evaluated on later data.
DEFAULT_CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)


def _new_model_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a timestamped model directory, so that earlier models are not overwritten."""
    return f"{resolve_output_dir(spark, output)}/{name}/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"


def schedule_archetypes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster weekly schedules into eight typical opening patterns and assign each listing to one."""
    return ScheduleArchetypes(spark, resolve_output_dir(spark, output)).fit(
        read_feed(spark, data_dir, "menu")
    )


def listing_match_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a same-store classifier on the reviews labeled before the cutoff, and score all other reviews."""
    model_path = _new_model_path(spark, output, "listing_match_model")
    reviews = read_table(spark, data_dir, "match_reviews")
    current_slugs = listing_match.resolve_normalized_slugs(
        read_table(spark, data_dir, "slug_renames")
    )
    is_training_row = (
        F.col("same_store").isNotNull() & (F.col("reviewed_at") < F.lit(cutoff))
    ).eqNullSafe(True)
    listing_match.train_match_model(
        reviews.where(is_training_row), current_slugs, model_path
    )
    scored = listing_match.score_pairs(
        reviews.where(~is_training_row), current_slugs, model_path
    )
    return scored.select(
        "review_id", "match_probability", "predicted_same", "same_store"
    )


def mismatch_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict which listings will be mismatched a week after the cutoff, and include the actual outcomes."""
    model_path = _new_model_path(spark, output, "mismatch_risk_model")
    schedules = materialize(extract_feed_schedules(*read_feeds(spark, data_dir)))
    mismatch_risk.train_risk_model(schedules, cutoff, model_path)
    return mismatch_risk.backtest_risk(schedules, cutoff, model_path)


def unusual_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current schedules that are anomalous for their metro area, their brand and their own history."""
    return unusual.find_unusual_schedules(
        *read_feeds(spark, data_dir), read_table(spark, data_dir, "kitchens")
    )
