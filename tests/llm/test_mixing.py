"""Tests for source mixing: token targets, block packing and proportional interleaving."""

from collections import Counter, defaultdict
from random import Random

import pytest

from kitchenclock.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    compute_source_targets,
)
from tests.builders import make_df
from tests.comparing import NO_COALESCE_CONF, assert_same_rows, collect_rows, settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents

BLOCK_TOKENS = 50
WEIGHTS = {"big": 2, "small": 4, "tiny": 3, None: 1, "unwanted": 0, "wordless": 5}
SOURCE_SIZES = {
    "big": 9000,
    "small": 2500,
    "tiny": 100,
    None: 1200,
    "unwanted": 50,
    "unweighed": 50,
    "wordless": 0,
}
TARGET_TOKENS = {"big": 3600, "small": 7200, "tiny": 300, None: 1800}


def make_corpus() -> list[tuple]:
    rng = Random(1)
    rows = [(None, None, "wordless"), (1, "", "big")]
    for source, remaining_tokens in SOURCE_SIZES.items():
        while remaining_tokens:
            size = min(remaining_tokens, rng.choice([1, 7, 7, 30, 260]))
            rows.append((rng.choice([None, *range(40)]), "w " * size, source))
            remaining_tokens -= size
    return rows


def run_mix_sources(spark, docs_df):
    return mix_sources(
        docs_df,
        make_df(spark, "source string, weight int", WEIGHTS.items()),
        block_tokens=BLOCK_TOKENS,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix_sources(spark, documents(spark, make_corpus()))


@pytest.fixture(scope="module")
def pieces(mix):
    return mix.pieces.orderBy("slot", "position").collect()


def test_each_source_meets_target_and_samples_documents_evenly(mix):
    usage = mix.usage().collect()
    tokens_by_source = Counter()
    assert len(usage) == len(make_corpus())
    for row in usage:
        assert (row.source_size, row.target) == pytest.approx(
            (SOURCE_SIZES[row.source], TARGET_TOKENS.get(row.source, 0))
        )
        full_passes = TARGET_TOKENS.get(row.source, 0) // max(row.source_size, 1)
        assert full_passes * row.size <= row.taken <= min(full_passes + 1, 3) * row.size
        tokens_by_source[row.source] += row.taken
    assert +tokens_by_source == TARGET_TOKENS


def test_blocks_are_full_and_single_source(pieces):
    tokens_by_slot = Counter()
    sources_by_slot = defaultdict(set)
    for piece in pieces:
        assert piece.position == tokens_by_slot[piece.slot]
        tokens_by_slot[piece.slot] += piece.n_tokens
        sources_by_slot[piece.slot].add(piece.source)
    assert set(tokens_by_slot.values()) == {BLOCK_TOKENS} and set(
        map(len, sources_by_slot.values())
    ) == {1}


def test_every_prefix_matches_target_proportions(pieces):
    block_counts = Counter()
    for prefix_length, source in enumerate(
        (piece.source for piece in pieces if piece.position == 0), start=1
    ):
        block_counts[source] += 1
        assert all(
            abs(
                block_counts[name]
                - prefix_length * target / sum(TARGET_TOKENS.values())
            )
            < 3
            for name, target in TARGET_TOKENS.items()
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, pieces):
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "11"}):
        rerun_df = run_mix_sources(
            spark, documents(spark, make_corpus()[::-1]).repartition(3)
        ).pieces
    assert_same_rows(rerun_df.drop("row"), [piece[:3] + piece[4:] for piece in pieces])


@pytest.mark.parametrize(
    ("share", "targets"), [(1, [30, 390, 720]), (9, [30, 390, 3000]), (0, [0, 0, 0])]
)
def test_redistributes_excess_until_targets_are_within_caps(spark, share, targets):
    sizes_df = make_df(
        spark, "source string, source_size long", [("a", 10), ("b", 130), ("c", 1000)]
    )
    targets_df = compute_source_targets(
        sizes_df, sizes_df.selectExpr("source", "1 AS weight"), share, max_passes=3
    )
    assert [
        target
        for (target,) in collect_rows(targets_df.orderBy("source").select("target"))
    ] == targets


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    weights_df = assign_cyclic_weights(documents(spark, EDGE_CASE_ROWS), (1, 2, 3))
    assert_same_rows(weights_df, [("Z", 1), ("a", 2), ("odd", 3), ("é", 1), (None, 2)])
