"""Hamming distance search over 64-bit fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two similar fingerprints must be nearly identical in at least one segment. Each segment therefore gets an index of all
fingerprints, which is probed with the values in a small Hamming ball around each fingerprint's segment value. The
search has no false negatives.

Each index is partitioned into buckets (the ``page`` column) by the leading bits of its segment. Spark enumerates the
flips of those prefix bits and joins the matching buckets; flips of the remaining bits are enumerated within each bucket
pair. Buckets skewed by many near-duplicates are split into tiles of bounded size (the ``sheet`` column), which are
searched by separate tasks.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenclock.llm.balanced import skew_aware_lookup_join
from kitchenclock.llm.batches import lengths_to_offsets, ship_package
from kitchenclock.sources.storage import materialize

# Approximate maximum number of fingerprints per tile. Buckets are sized so an average one fills at most half a tile.
TILE_SIZE = 1024


class Segment(NamedTuple):
    """The bit range ``[shift, shift + width)`` of a fingerprint and the Hamming radius to search within it."""

    shift: int
    width: int
    radius: int

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints >> self.shift & (1 << self.width) - 1


def plan_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Split the 64 bits into segments and assign each a search radius.

    The values of ``radius + 1`` sum to ``max_distance + 1``, so by the pigeonhole principle every matching pair is
    within the radius of at least one segment.
    """
    if not 2 <= n_segments <= 64 or max_distance < 0:
        raise ValueError(
            "n_segments must be from 2 to 64, and max_distance must not be negative"
        )
    radius, remainder = divmod(max_distance, n_segments)
    bounds = pairwise(64 * i // n_segments for i in range(n_segments + 1))
    segments = (
        Segment(low, high - low, radius - (i > remainder))
        for i, (low, high) in enumerate(bounds)
    )
    return [segment for segment in segments if segment.radius >= 0]


@cache
def hamming_ball(width: int, radius: int) -> tuple[int, ...]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bits = [1 << position for position in range(width)]
    return tuple(
        sum(flipped)
        for n_flips in range(radius + 1)
        for flipped in combinations(bits, n_flips)
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None = None,
    sheet_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all pairs within ``max_distance``.

    This avoids emitting every matching pair. The input must be materialized, with a ``fingerprint`` column of distinct
    longs. The default is three segments, or two once wider segments are needed to distinguish most fingerprints (from
    about 50 million fingerprints).
    """
    ship_package()
    n_fingerprints = max(fingerprints.count(), 2)
    segments = plan_segments(
        n_segments or min(3, max(2, round(64 / math.log2(n_fingerprints)))),
        max_distance,
    )
    prefix_bits = min(
        (2 * n_fingerprints // sheet_size).bit_length(),
        *(segment.width for segment in segments),
    )

    def search_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((0, 2), np.int64)]
            for bucket, n_flipped, probes, table in zip(*batch.columns, strict=True):
                shift, width, radius = segments[bucket.as_py() >> prefix_bits]
                suffix = Segment(shift, width - prefix_bits, radius - n_flipped.as_py())
                edges.append(
                    _probe(
                        probes.values.to_numpy(),
                        table.values.to_numpy(),
                        suffix,
                        max_distance,
                    )
                )
            endpoints = np.concatenate(edges).ravel()
            forest = _spanning_forest(
                endpoints,
                np.arange(0, len(endpoints), 2),
                np.arange(1, len(endpoints), 2),
            )
            yield pa.record_batch({"a": forest[:, 0], "b": forest[:, 1]})

    # A retried task may produce a different spanning forest, so materialize the edges before any shuffle.
    return materialize(
        _build_tile_pairs(fingerprints, segments, prefix_bits, sheet_size).mapInArrow(
            search_tile_pairs, "a long, b long"
        )
    )


def _build_tile_pairs(
    fingerprints: DataFrame,
    segments: Sequence[Segment],
    prefix_bits: int,
    sheet_size: int,
) -> DataFrame:
    """Return one row (page, flipped, probes, table) per tile pair whose buckets are within their segment's radius."""
    bucket_ids = (
        F.shiftright("fingerprint", shift + width - prefix_bits).bitwiseAND(
            2**prefix_bits - 1
        )
        + (i << prefix_bits)
        for i, (shift, width, _) in enumerate(segments)
    )
    entries = fingerprints.withColumn("page", F.explode(F.array(*bucket_ids)))
    bucket_sizes = materialize(
        entries.groupBy("page")
        .count()
        .withColumn("n_sheets", F.ceil(F.col("count") / sheet_size))
    )
    with_sizes = skew_aware_lookup_join(
        entries, bucket_sizes, "page", frequency="count", spread_by="fingerprint"
    )
    tiles = with_sizes.groupBy(
        "page", F.pmod(F.xxhash64("fingerprint"), F.col("n_sheets")).alias("sheet")
    )
    tiles = materialize(tiles.agg(F.collect_list("fingerprint").alias("table")))

    segment_masks = F.array(
        *(
            F.lit(list(hamming_ball(prefix_bits, segment.radius))).cast("array<long>")
            for segment in segments
        )
    )
    flip_mask = F.explode(
        F.get(segment_masks, F.shiftright("page", prefix_bits).cast("int"))
    ).alias("flip")
    bucket_flips = bucket_sizes.select(
        F.col("page").alias("home"), F.col("n_sheets").alias("n_home_sheets"), flip_mask
    )
    bucket_pairs = (
        bucket_flips.withColumn("page", F.expr("home ^ flip"))
        .where("home <= page")
        .join(bucket_sizes, "page")
    )

    # Include the tile number in the join key so each task handles only a few tiles of a skewed bucket.
    probe_tiles = bucket_pairs.withColumn(
        "home_sheet", F.explode(F.expr("sequence(0, n_home_sheets - 1)"))
    )
    probe_tiles = probe_tiles.join(
        tiles.toDF("home", "home_sheet", "probes").hint("shuffle_hash"),
        ["home", "home_sheet"],
    )
    tile_pairs = probe_tiles.withColumn(
        "sheet",
        F.explode(F.expr("sequence(if(home = page, home_sheet, 0), n_sheets - 1)")),
    )
    tile_pairs = tile_pairs.join(tiles.hint("shuffle_hash"), ["page", "sheet"])
    return tile_pairs.select(
        "page", F.bit_count("flip").alias("flipped"), "probes", "table"
    )


def _probe(
    probes: np.ndarray, table: np.ndarray, segment: Segment, max_distance: int
) -> np.ndarray:
    """Look up candidates within each probe's segment radius and return a spanning forest of the verified matches."""
    masks = hamming_ball(segment.width, segment.radius)
    table = table[np.argsort(segment.of(table))]
    table_keys = segment.of(table)
    probe_keys = (segment.of(probes)[:, None] ^ np.array(masks)).ravel()
    match_starts = np.searchsorted(table_keys, probe_keys)
    n_matches = np.searchsorted(table_keys, probe_keys, "right") - match_starts
    left = np.repeat(np.arange(len(probe_keys)) // len(masks), n_matches)
    right = np.repeat(
        match_starts - lengths_to_offsets(n_matches)[:-1], n_matches
    ) + np.arange(len(left))
    within_distance = (
        np.bitwise_count((probes[left] ^ table[right]).view(np.uint64)) <= max_distance
    )
    return _spanning_forest(
        np.concatenate((probes, table)),
        left[within_distance],
        right[within_distance] + len(probes),
    )


def _spanning_forest(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Given edges as indices into ``values``, pair each non-root value with its root, the minimum of its component."""
    nodes, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    left = node_ids[left]
    right = node_ids[right]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return np.column_stack((nodes, nodes[roots]))[nodes != nodes[roots]]
