"""Entity matching model, trained on review labels, that predicts if differently spelled listings are the same store.

Features depend only on a pair's four names and the slug rename log, so identical pairs get identical scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions.text import (
    edit_similarity,
    jaccard,
    normalize_name_unicode,
    trigrams,
)
from kitchenclock.models.classifier import train_classifier, with_predicted_probability
from kitchenclock.operators.fetches import FEEDS
from kitchenclock.operators.identity import resolve_slug_renames, with_present_slug

FEATURES = (
    "same_kitchen",
    "slug_similarity",
    "brand_similarity",
    "brand_overlap",
    "both_alike",
    "name_missing",
)


def resolve_normalized_slugs(slug_renames: DataFrame) -> DataFrame:
    """Apply ``resolve_slug_renames`` to normalized slugs, so old slugs match regardless of punctuation."""
    normalized_cols = {
        column: normalize_name_unicode(F.col(column))
        for column in ("old_slug", "new_slug")
    }
    return resolve_slug_renames(slug_renames.withColumns(normalized_cols))


def with_pair_features(pairs: DataFrame, current_slugs: DataFrame) -> DataFrame:
    """Add the model's features to rows with rule_b_name, rule_vb_name, menu_b_name and menu_vb_name."""
    df = pairs
    for feed in FEEDS:
        slug, brand = (
            normalize_name_unicode(F.col(f"{feed}_{name}"))
            for name in ("b_name", "vb_name")
        )
        df = df.withColumns(
            {f"{feed}_slug": slug, f"{feed}_kitchen": slug, f"{feed}_brand": brand}
        )
        df = with_present_slug(df, f"{feed}_kitchen", current_slugs)

    def get_feed_cols(name: str) -> list[Column]:
        return [F.col(f"{feed}_{name}") for feed in FEEDS]

    same_kitchen = (F.col("rule_kitchen") == F.col("menu_kitchen")).cast("double")
    brand_similarity = edit_similarity(*get_feed_cols("brand"))
    features = {
        "same_kitchen": same_kitchen,
        "slug_similarity": F.greatest(
            edit_similarity(*get_feed_cols("slug")), same_kitchen
        ),
        "brand_similarity": brand_similarity,
        "brand_overlap": jaccard(*map(trigrams, get_feed_cols("brand"))),
        # Interaction term: kitchens and brands are many-to-many, so only their combination identifies a store.
        "both_alike": same_kitchen * brand_similarity,
        "name_missing": F.concat(
            *get_feed_cols("slug"), *get_feed_cols("brand")
        ).isNull(),
    }
    return df.select(
        *pairs.columns,
        *(F.zeroifnull(features[n].cast("double")).alias(n) for n in FEATURES),
    )


def train_match_model(
    reviews: DataFrame, current_slugs: DataFrame, model_path: str
) -> None:
    """Train on reviews with a non-null same_store label and save the model to a new path."""
    examples = with_pair_features(
        reviews.where(F.col("same_store").isNotNull()), current_slugs
    )
    train_classifier(
        examples.withColumnRenamed("same_store", "label"), FEATURES, "0.5", model_path
    )


def score_pairs(
    pairs: DataFrame, current_slugs: DataFrame, model_path: str
) -> DataFrame:
    """Add match_probability and predicted_same using the saved model."""
    scored = with_predicted_probability(
        with_pair_features(pairs, current_slugs), model_path
    )
    probability = F.col("chance")
    return scored.select(
        *pairs.columns,
        probability.alias("match_probability"),
        (probability >= 0.5).alias("predicted_same"),
    )
