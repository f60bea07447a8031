"""Predict which listings will have mismatched hours one week ahead.

All functions take the output of ``fetches.extract_feed_schedules``. Features are point-in-time: they use only fetches
made before the as-of time.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenclock.functions.instants import seconds_between
from kitchenclock.functions.text import jaccard
from kitchenclock.models.classifier import train_classifier, with_predicted_probability
from kitchenclock.operators.fetches import (
    FEEDS,
    LISTING_KEY,
    is_feed,
    latest_per_feed_aggs,
)

HORIZON = timedelta(days=7)

# Mismatches start and persist for different reasons, so each signal gets a separate weight for each current state.
SIGNALS = ("rule_changed", "menu_changed", "both_changed", "days_unseen", "days_apart")
FEATURES = (
    "mismatched",
    "shared_windows",
    "one_side_closed",
    *(
        f"{signal}_{state}"
        for signal in SIGNALS
        for state in ("if_mismatched", "if_agreeing")
    ),
)


def build_listing_features(
    schedules: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Build features per listing and as-of time, where both feeds have an earlier usable fetch of the listing."""

    def has_changed(feed: str) -> Column:
        schedule_hash = F.when(is_feed(feed), F.xxhash64("schedule"))
        return (F.min(schedule_hash) != F.max(schedule_hash)).alias(f"{feed}_changed")

    def log_days_between(start: Column, end: Column) -> Column:
        return F.log1p(
            F.abs(seconds_between(start, end)) / timedelta(days=1).total_seconds()
        )

    rule = F.col("rule.schedule")
    menu = F.col("menu.schedule")
    signals = {
        "rule_changed": F.col("rule_changed"),
        "menu_changed": F.col("menu_changed"),
        "both_changed": F.col("rule_changed") & F.col("menu_changed"),
        "days_unseen": log_days_between(
            F.greatest("rule.fetched_at", "menu.fetched_at"), F.col("instant")
        ),
        "days_apart": log_days_between(
            F.col("rule.fetched_at"), F.col("menu.fetched_at")
        ),
    }
    features = {
        "mismatched": rule != menu,
        "shared_windows": F.coalesce(jaccard(rule, menu), F.lit(1.0)),
        "one_side_closed": (F.size(rule) == 0) != (F.size(menu) == 0),
    }
    for name, signal in signals.items():
        features[f"{name}_if_mismatched"] = F.when(rule != menu, signal)
        features[f"{name}_if_agreeing"] = F.when(rule == menu, signal)
    return (
        schedules.select("*", F.explode(F.lit(list(as_of_times))).alias("instant"))
        .where(F.col("fetched_at") < F.col("instant"))
        .groupBy(*LISTING_KEY, "instant")
        .agg(*latest_per_feed_aggs(), *map(has_changed, FEEDS))
        .where(rule.isNotNull() & menu.isNotNull())
        .select(
            *LISTING_KEY,
            "instant",
            *(F.zeroifnull(features[n].cast("double")).alias(n) for n in FEATURES),
        )
    )


def train_risk_model(
    schedules: DataFrame, cutoff: datetime, model_path: str, weeks: int = 2
) -> None:
    """Train on week-over-week transitions in the ``weeks`` weeks before the cutoff and save the model to a new path."""
    snapshots = build_listing_features(
        schedules, [cutoff - weeks_ago * HORIZON for weeks_ago in range(weeks + 1)]
    )
    label = F.lead("mismatched").over(
        Window.partitionBy(*LISTING_KEY).orderBy("instant")
    )
    examples = snapshots.withColumn("label", label).where(F.col("label").isNotNull())
    train_classifier(examples, FEATURES, "mismatched", model_path)


def forecast_risk(schedules: DataFrame, as_of: datetime, model_path: str) -> DataFrame:
    """Return each comparable listing's ``mismatched_now`` at ``as_of`` and its ``risk`` of a mismatch a week later."""
    scored = with_predicted_probability(
        build_listing_features(schedules, [as_of]), model_path
    )
    return scored.select(
        *LISTING_KEY,
        (F.col("mismatched") == 1).alias("mismatched_now"),
        F.col("chance").alias("risk"),
    )


def backtest_risk(schedules: DataFrame, as_of: datetime, model_path: str) -> DataFrame:
    """Join the output of ``forecast_risk`` with the actual outcome, ``mismatched_later``."""
    future_features = build_listing_features(schedules, [as_of + HORIZON])
    actuals = future_features.select(
        *LISTING_KEY, (F.col("mismatched") == 1).alias("mismatched_later")
    )
    return forecast_risk(schedules, as_of, model_path).join(
        actuals.hint("merge"), list(LISTING_KEY)
    )
