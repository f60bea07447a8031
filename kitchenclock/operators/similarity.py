"""Fuzzy matching of names across the two platforms, with no cross join and no false negatives.

Both similarity joins use prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in
data cleaning", 2006). Each name's trigrams are sorted in one global order, rarest first. If a match can be missing at
most k of them, the first two shared trigrams are among the first k + 2 of each name. The join key is therefore a pair
of rare trigrams, so even a word that appears in half of all names seldom produces a candidate pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions.evaluation import with_column_evaluated_once
from kitchenclock.functions.payload import flatten_non_null
from kitchenclock.functions.text import (
    NGRAM_LENGTH,
    jaccard,
    symmetric_difference_lower_bound,
    normalize_name_ascii,
    hash_set_to_bitmap,
    trigrams,
)
from kitchenclock.operators.fetches import (
    FEEDS,
    LISTING_KEY,
    is_feed,
    has_listing_key,
    with_listing_key,
)
from kitchenclock.operators.windows import union_feeds
from kitchenclock.sources.storage import materialize

# Only the most frequent trigrams are ranked. The rest are treated as equally rare, which does not affect recall.
MAX_RANKED_TRIGRAMS = 200_000

# Brands with more trigrams than this would generate too many trigram pairs, so they join on single trigrams.
MAX_PAIRED_TRIGRAMS = 100

# Added to bounds so that floating-point error cannot make them too tight.
FLOAT_EPSILON = 1e-6


def near_miss_listings(
    rule_feed: DataFrame, menu_feed: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest matches for listings that appear in only one feed.

    After normalizing all names to lowercase letters and digits, the slugs must be equal and the Levenshtein distance
    between the brands must be at most ``max_edits``.
    """
    padding = F.lit("_" * (NGRAM_LENGTH - 1))
    unmatched_listings = (
        _union_listing_names(rule_feed, menu_feed)
        .where(has_listing_key())
        .groupBy(*LISTING_KEY)
        .agg(*_feed_presence_flags())
        .where(F.col("rule") != F.col("menu"))
        .select(
            F.when(F.col("rule"), "rule").otherwise("menu").alias("feed"),
            *LISTING_KEY,
            *(
                normalize_name_ascii(F.col(name)).alias(f"plain_{name}")
                for name in LISTING_KEY
            ),
        )
        .where((F.col("plain_slug") != "") & (F.col("plain_brand") != ""))
        .withColumn("grams", trigrams(F.concat(padding, F.col("plain_brand"), padding)))
    )
    # A single edit affects at most NGRAM_LENGTH trigrams.
    candidates = _candidate_pairs(
        unmatched_listings,
        _trigram_pair_signatures(F.lit(max_edits * NGRAM_LENGTH)),
        same=["plain_slug"],
    )
    return (
        candidates.select(
            *(
                F.col(f"{feed}.{name}").alias(f"{feed}_{name}")
                for feed in FEEDS
                for name in LISTING_KEY
            ),
            F.levenshtein("rule.plain_brand", "menu.plain_brand", max_edits).alias(
                "brand_edits"
            ),
        )
        .where("brand_edits >= 0")
        .distinct()
    )


def similar_brand_names(
    rule_feed: DataFrame, menu_feed: DataFrame, min_similarity: float = 0.6
) -> DataFrame:
    """Match brands found only in the rule feed to all menu brands with trigram Jaccard similarity >= min_similarity."""
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the least similarity must be above 0 and at most 1, got {min_similarity}"
        )
    brands = (
        _union_listing_names(rule_feed, menu_feed)
        .where(F.length("brand") >= NGRAM_LENGTH)
        .groupBy("brand")
        .agg(*_feed_presence_flags())
        .select(
            F.when(F.col("menu"), "menu").otherwise("rule").alias("feed"),
            "brand",
            trigrams(F.col("brand")).alias("grams"),
        )
    )
    brands_with_bitmaps = brands.withColumns(
        {"size": F.size("grams"), "bitmap": hash_set_to_bitmap(F.col("grams"))}
    )
    max_symmetric_diff = (F.col("rule.size") + F.col("menu.size")) * (
        1 - min_similarity
    ) / (1 + min_similarity) + FLOAT_EPSILON
    candidates = (
        _candidate_pairs(brands_with_bitmaps, _brand_signatures(min_similarity))
        .where(
            symmetric_difference_lower_bound(F.col("rule.bitmap"), F.col("menu.bitmap"))
            <= max_symmetric_diff
        )
        .select(*(F.col(f"{feed}.brand").alias(f"{feed}_brand") for feed in FEEDS))
        .distinct()
    )
    similarity = jaccard(trigrams(F.col("rule_brand")), trigrams(F.col("menu_brand")))
    return with_column_evaluated_once(candidates, "similarity", similarity).where(
        F.col("similarity") >= min_similarity
    )


def _union_listing_names(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    return with_listing_key(
        union_feeds(
            rule_feed.select("b_name", "vb_name"), menu_feed.select("b_name", "vb_name")
        )
    )


def _feed_presence_flags() -> list[Column]:
    return [F.bool_or(is_feed(feed)).alias(feed) for feed in FEEDS]


def _trigram_pair_signatures(max_missing: Column) -> Column:
    """Hash every pair among a row's first ``max_missing`` + 2 trigrams.

    Two padding values are appended as placeholders for names too short to guarantee two shared trigrams.
    """
    padded_grams = F.concat(F.col("grams"), F.lit(["", ""]))

    def hash_with_preceding(second: Column, position: Column) -> Column:
        return F.transform(
            F.slice(padded_grams, 1, position), lambda first: F.xxhash64(first, second)
        )

    return F.flatten(
        F.transform(F.slice(padded_grams, 1, max_missing + 2), hash_with_preceding)
    )


def _brand_signatures(min_similarity: float) -> Column:
    """Build join signatures for similar brands: trigram pairs, or single trigrams if either brand is long."""
    size = F.size("grams")
    max_missing = F.floor(size * (1 - min_similarity) + FLOAT_EPSILON).cast("int")
    single_signatures = F.transform(
        F.slice("grams", 1, max_missing + 1), lambda gram: F.xxhash64(gram)
    )
    can_match_long_brand = size >= MAX_PAIRED_TRIGRAMS * min_similarity
    return flatten_non_null(
        F.array(
            F.when(size <= MAX_PAIRED_TRIGRAMS, _trigram_pair_signatures(max_missing)),
            F.when(can_match_long_brand, single_signatures),
        )
    )


def _candidate_pairs(
    names: DataFrame, signatures: Column, same: Sequence[str] = ()
) -> DataFrame:
    """Join the two feeds, aliased ``rule`` and ``menu``, producing one row per pair and shared signature.

    ``signatures`` is an array expression over the row's ``grams``, sorted rarest first. ``same`` lists extra join keys.
    """
    exploded = (
        _sort_grams_by_frequency(names)
        .withColumn("signature", F.explode(signatures))
        .drop("grams")
    )
    rule, menu = (exploded.where(is_feed(feed)).alias(feed) for feed in FEEDS)
    # Spark's size estimates ignore the exploded signatures, so force a sort-merge join to prevent a broadcast.
    return rule.join(menu.hint("merge"), ["signature", *same])


def _sort_grams_by_frequency(names: DataFrame) -> DataFrame:
    """Sort each row's ``grams`` by ascending document frequency and materialize the result."""
    names_with_id = materialize(
        names.withColumn("row_id", F.monotonically_increasing_id())
    )
    grams = names_with_id.select("row_id", F.explode("grams").alias("gram"))
    frequent_grams = (
        grams.groupBy("gram")
        .count()
        .orderBy(F.desc("count"), "gram")
        .limit(MAX_RANKED_TRIGRAMS)
    )
    sorted_grams = (
        grams.join(F.broadcast(frequent_grams), "gram", "left")
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias(
                "grams"
            )
        )
    )
    return materialize(
        names_with_id.drop("grams").join(sorted_grams, "row_id").drop("row_id")
    )
