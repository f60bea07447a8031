"""Normalization and string similarity for fuzzy name matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NGRAM_LENGTH = 3
BITMAP_WORDS = 4


def normalize_name_ascii(name: Column) -> Column:
    """Lowercase a name and keep only a-z and 0-9."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]", "")


def normalize_name_unicode(name: Column) -> Column:
    """Lowercase a name and keep only Unicode letters and digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def trigrams(name: Column) -> Column:
    """Return the distinct character trigrams, or an empty array for names shorter than three code points."""
    starts = F.sequence(F.lit(1), F.length(name) - (NGRAM_LENGTH - 1))
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: F.substring(name, start, NGRAM_LENGTH))
    )
    return F.when(F.length(name) >= NGRAM_LENGTH, ngrams).otherwise(
        F.array().cast("array<string>")
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (intersection over union) of two sets, or null if both are empty."""
    return F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        F.array_size(F.array_union(left, right)),
    )


def hash_set_to_bitmap(items: Column) -> Column:
    """Hash a set into a bitmap of four 64-bit words. Each element toggles the bit selected by its hash."""

    def build_word(word_index: Column) -> Column:
        def toggle_bit(acc: Column, item: Column) -> Column:
            bit_offset = F.pmod(F.hash(item), 64 * BITMAP_WORDS) - 64 * word_index
            mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
            return F.when(bit_offset.between(0, 63), acc.bitwiseXOR(mask)).otherwise(
                acc
            )

        return F.aggregate(items, F.lit(0).cast("bigint"), toggle_bit)

    return F.transform(F.sequence(F.lit(0), F.lit(BITMAP_WORDS - 1)), build_word)


def symmetric_difference_lower_bound(
    left_bitmap: Column, right_bitmap: Column
) -> Column:
    """Return the Hamming distance, a cheap lower bound on the symmetric difference size: shared elements cancel out."""
    return sum(
        F.bit_count(left_bitmap[index].bitwiseXOR(right_bitmap[index]))
        for index in range(BITMAP_WORDS)
    )


def edit_similarity(name: Column, other: Column) -> Column:
    """Return 1 minus the Levenshtein distance normalized by the longer string's length, or null if both are empty."""
    return 1 - F.try_divide(
        F.levenshtein(name, other), F.greatest(F.length(name), F.length(other))
    )
