"""Tests for SimHash fingerprints and near-duplicate clustering against a brute-force all-pairs reference."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh64

from kitchenclock.llm import queries
from kitchenclock.llm.multi_index import find_spanning_edges
from kitchenclock.llm.simhash import find_near_duplicates
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return {node: frozenset(members) for node, members in components.items()}


def brute_force_clusters(fingerprints, max_distance: int) -> dict[int, frozenset]:
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def reference_near_duplicates(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_simhash(text or "")) for doc_id, text, *_ in rows
    ]
    clusters = brute_force_clusters({fp for _, fp in doc_fingerprints}, 4)
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    canonical_ids = {
        fp: min(
            (doc_id for doc_id, other_fp in docs_with_id if other_fp in clusters[fp]),
            default=None,
        )
        for fp in clusters
    }
    return [(doc_id, fp, canonical_ids[fp]) for doc_id, fp in doc_fingerprints]


@pytest.mark.parametrize(
    ("distance", "n_segments", "sheet_size"),
    [(4, 3, 16), (4, 2, 64), (7, 3, 1024), (1, 3, 8)],
)
def test_multi_index_clusters_match_brute_force(
    spark, distance, n_segments, sheet_size
):
    rng = Random(sheet_size)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(700):
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = {fp - (fp >> 63 << 64) for fp in fingerprints}
    edges_df = find_spanning_edges(
        make_df(spark, "fingerprint long", zip(signed_fingerprints)),
        distance,
        n_segments,
        sheet_size,
    )
    assert connected_components(
        signed_fingerprints, collect_rows(edges_df)
    ) == brute_force_clusters(signed_fingerprints, distance)


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    cluster = {1 << high | 1 << low for high in range(63) for low in range(high)}
    edges = collect_rows(
        find_spanning_edges(
            make_df(spark, "fingerprint long", zip(cluster)), 4, sheet_size=128
        )
    )
    assert (
        len(edges) < 10 * len(cluster)
        and connected_components(cluster, edges)[3] == cluster
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    rows = EDGE_CASE_ROWS + [
        (100 - n, generate_text(1, 3000 - 40 * n).upper().replace("É", "é"), "s")
        for n in range(12)
    ]
    actual = collect_rows(find_near_duplicates(documents(spark, rows)))
    expected = reference_near_duplicates(rows)
    assert Counter(
        (doc_id, fp % 2**64, canonical_id) for doc_id, fp, canonical_id, *_ in actual
    ) == Counter(expected)
    clusters = set(brute_force_clusters({fp for _, fp, _ in expected}, 4).values())
    kept_rows = [
        (doc_id, canonical_id)
        for doc_id, _, canonical_id, is_kept, _ in actual
        if is_kept
    ]
    assert (
        len(kept_rows) == len(clusters)
        and all(doc_id == canonical_id for doc_id, canonical_id in kept_rows)
        and max(map(len, clusters)) > 2
    )


def test_sample_corpus_near_duplicates_match_reference(spark, sample_dir):
    expected = reference_near_duplicates(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual_df = queries.near_copies(spark, sample_dir).drop("kept")
    assert_same_rows(
        actual_df,
        [(doc_id, f"{fp:016x}", canonical_id) for doc_id, fp, canonical_id in expected],
    )
