"""Measure published hours against the hours confirmed by kitchens, to identify which platform is wrong.

A confirmation holds a listing, a validity period [valid_from, valid_to) and the actual hours in that period. Where
periods overlap, the largest confirmation_id takes precedence. Joining a listing's fetches to all its confirmations
would be quadratic, so overlaps are resolved first, and each fetch is then as-of joined to the latest period boundary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions import spans
from kitchenclock.functions.clock import weekday_index
from kitchenclock.functions.evaluation import with_column_evaluated_once
from kitchenclock.functions.schedule import build_schedule
from kitchenclock.operators.fetches import (
    LISTING_KEY,
    has_listing_key,
    with_listing_key,
)
from kitchenclock.operators.timeline import Running, Timeline
from kitchenclock.sources.storage import materialize

# Sentinel end time for open-ended periods, in microseconds.
MAX_INSTANT = 2**63 - 1


def published_hours_accuracy(
    schedules: DataFrame, confirmed_hours: DataFrame
) -> DataFrame:
    """Count the incorrect minutes per week for each ``extract_feed_schedules`` row covered by a confirmation.

    false_open_minutes are open only in the fetch, and false_closed_minutes only in the confirmation. A confirmation
    with null hours is ignored, while one with no valid window means closed all week. Duplicate rows count once.
    """
    fetches = (
        schedules.distinct()
        .withColumn("instant", F.unix_micros("fetched_at"))
        .drop("fetched_at")
    )
    events = fetches.unionByName(
        _resolve_active_confirmations(_prepare_confirmations(confirmed_hours)),
        allowMissingColumns=True,
    )
    # Boundary rows have a null feed, so they sort before fetches with the same timestamp.
    order = ("instant", "feed", "fetch_id", "border")
    state = F.when(F.col("feed").isNull(), F.struct("border", "confirmation"))
    matched_fetches = (
        Timeline.of(events, order)
        .scan(LISTING_KEY, order, state=Running("max", state, "before"))
        .rows()
        .where("feed IS NOT NULL AND state.confirmation IS NOT NULL")
        .select("feed", "fetch_id", *LISTING_KEY, "schedule", "state.confirmation.*")
    )
    union_minutes = spans.total_minutes(spans.either_edges("schedule", "confirmed"))
    return with_column_evaluated_once(matched_fetches, "either", union_minutes).select(
        "feed",
        "fetch_id",
        *LISTING_KEY,
        "confirmation_id",
        (F.col("either") - spans.total_minutes(spans.open_edges("confirmed"))).alias(
            "false_open_minutes"
        ),
        (F.col("either") - spans.total_minutes(spans.open_edges("schedule"))).alias(
            "false_closed_minutes"
        ),
    )


def _prepare_confirmations(confirmed_hours: DataFrame) -> DataFrame:
    """Return slug, brand, start, stop and a ``confirmation`` struct (ID and schedule) for each valid confirmation."""
    days = F.transform("hours.day", lambda day: F.array(weekday_index(F.lower(day))))
    schedule = build_schedule(F.col("hours.open_time"), F.col("hours.close_time"), days)
    complete_rows = with_listing_key(confirmed_hours).where(
        has_listing_key() & F.col("hours").isNotNull()
    )
    confirmations = complete_rows.select(
        *LISTING_KEY,
        F.unix_micros("valid_from").alias("start"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(MAX_INSTANT)).alias("stop"),
        F.struct("confirmation_id", schedule.alias("confirmed")).alias("confirmation"),
    )
    return confirmations.where("start < stop").distinct()


def _resolve_active_confirmations(confirmations: DataFrame) -> DataFrame:
    """Return each listing's period boundaries with their index (``border``), time and active confirmation, if any.

    Implements a segment tree as a join. Each confirmation is assigned to the aligned blocks of 1, 2, 4, ... boundaries
    at both ends of its period, and each boundary looks up the one block of each size that contains it. So n
    confirmations produce O(n log n) rows regardless of overlap. Boundary indexes start at 1, so the first block of
    every size is never assigned.
    """
    order = ("instant", "confirmation")
    endpoints = confirmations.select(
        *LISTING_KEY,
        "confirmation",
        F.explode(F.array("start", "stop")).alias("instant"),
    )
    ranked = (
        Timeline.of(endpoints, order)
        .scan(LISTING_KEY, order, earlier=Running("sum", F.lit(1), "before"))
        .rows()
    )
    boundaries = materialize(
        ranked.withColumn("border", F.zeroifnull("earlier") + 1).drop("earlier")
    )

    latest_confirmation = F.max("confirmation").alias("confirmation")
    block_confirmations = (
        boundaries.groupBy(*LISTING_KEY, "confirmation")
        .agg(F.min("border").alias("start"), F.max("border").alias("stop"))
        .withColumn("size", _powers_of_two(F.col("stop") - F.col("start")))
        .withColumns(
            {
                "first": F.expr("(start + size - 1) div size"),
                "last": F.expr("stop div size - 1"),
            }
        )
        .where("first <= last")
        .withColumn("block", F.explode(F.array("first", "last")))
        .groupBy(*LISTING_KEY, "size", "block")
        .agg(latest_confirmation)
    )
    return (
        boundaries.select(
            *LISTING_KEY,
            "instant",
            "border",
            _powers_of_two(F.col("border")).alias("size"),
        )
        .withColumn("block", F.expr("border div size"))
        .join(materialize(block_confirmations), [*LISTING_KEY, "size", "block"], "left")
        .groupBy(*LISTING_KEY, "instant", "border")
        .agg(latest_confirmation)
    )


def _powers_of_two(limit: Column) -> Column:
    """Explode into one row per power of two (1, 2, 4, ...) up to ``limit``, which must be positive."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.explode(
        F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("long"))
    )
