"""Bloom filter cascade with exact membership over a known universe of keys (Larisch et al., "CRLite", 2017).

The first level holds the member keys. The second holds the false positives of the first, the third holds the members
that are false positives of the second, and so on until a level has no false positives. A key is a member if it passes
an odd number of consecutive levels. For r members in a universe of s keys, the cascade takes about
1.44 r log2(s / r) + 6 r bits: under 8 bytes per member even if s is a trillion times r.
"""

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kitchenclock.llm.batches import lengths_to_offsets, ship_package, to_bytes
from kitchenclock.sources.storage import materialize

# Each level is sized for roughly this many false positives per key it holds.
LEVEL_SHRINK_FACTOR = 1 / 8


class BloomHasher(NamedTuple):
    n_words: int
    n_hashes: int
    seed: int

    def places(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each hash function, yield every key's 64-bit word index and its bit mask within that word."""
        digests = b"".join(map(xxh3_128_digest, to_bytes(keys), repeat(self.seed)))
        hashes, step = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        for _ in range(self.n_hashes):
            yield (hashes >> 16) % self.n_words, np.uint64(1) << (hashes >> 58)
            hashes = hashes + step


class BloomFilterLevel(NamedTuple):
    hashing: BloomHasher
    words: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        might_contain = np.ones(len(keys), bool)
        for word_index, mask in self.hashing.places(keys):
            might_contain &= self.words[word_index] & mask != 0
        return might_contain


class BloomCascade(NamedTuple):
    levels: tuple[BloomFilterLevel, ...]

    def holds(self, keys: pa.Array) -> np.ndarray:
        encoded = keys.dictionary_encode()
        is_member = np.zeros(len(encoded.dictionary), bool)
        candidates = np.arange(len(encoded.dictionary))
        for depth, level in enumerate(self.levels):
            candidates = candidates[level.passes(encoded.dictionary.take(candidates))]
            is_member[candidates] = depth % 2 == 0
        return is_member[encoded.indices.to_numpy()]

    def listed_among(self, keys: Column) -> Column:
        """Filter a null-free array to its member keys. Keys outside the cascade's universe may be misclassified."""
        ship_package()
        broadcast_cascade = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf("array<string>")
        def filter_members(lists: pa.Array) -> pa.Array:
            is_member = broadcast_cascade.value.holds(lists.flatten())
            lengths = np.bincount(
                pc.list_parent_indices(lists).to_numpy()[is_member],
                minlength=len(lists),
            )
            return pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(lengths), pa.int32()),
                lists.flatten().filter(is_member),
            )

        return filter_members(keys)


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from the ``key`` column of ``members`` and the ``keys`` array column of ``universe``.

    ``members`` must be materialized, and ``universe`` must contain every key that will be queried. The universe is
    scanned but never shuffled: only the keys that pass the first level are joined against the members.
    """
    ship_package()
    levels = []
    included, excluded = members, universe
    n_excluded = universe.agg(F.sum(F.size("keys"))).first()[0] or 0
    while n_included := included.count():
        levels.append(_build_level(included, n_included, n_excluded, seed=len(levels)))
        false_positives = excluded.select(
            F.explode_outer(
                BloomCascade((levels[-1],)).listed_among(F.col("keys"))
            ).alias("key")
        )
        false_positives = (
            false_positives.dropna().distinct().join(included, "key", "left_anti")
        )
        included, excluded, n_excluded = (
            materialize(false_positives),
            included.select(F.array("key").alias("keys")),
            n_included,
        )
    return BloomCascade(tuple(levels))


def _build_level(
    keys: DataFrame, n_keys: int, n_excluded: int, seed: int
) -> BloomFilterLevel:
    """Build one Bloom filter. Executors set the bits, and only the aggregated words are collected to the driver."""
    n_hashes = math.ceil(
        math.log2(max(n_excluded, n_keys) / (n_keys * LEVEL_SHRINK_FACTOR))
    )
    hasher = BloomHasher(
        math.ceil(n_keys * n_hashes / math.log(2) / 64), n_hashes, seed
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_index, mask in hasher.places(batch["key"]):
                yield pa.record_batch(
                    {"word": word_index.view(np.int64), "bits": mask.view(np.int64)}
                )

    nonzero_words = (
        keys.mapInArrow(set_bits, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(hasher.n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return BloomFilterLevel(hasher, words.view(np.uint64))
