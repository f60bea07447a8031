"""Test tree-merge deduplication against a group-by-text reference. Digest collisions are simulated."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from kitchenclock.llm import exact_dedup
from kitchenclock.llm.exact_dedup import (
    DigestCollisionError,
    find_digest_collisions,
    find_duplicates,
    tree_merge_entries,
)
from tests.comparing import NO_COALESCE_CONF, assert_same_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    max_partition_fraction,
    make_numbered_documents,
)


def reference_exact_dedup(rows, choose) -> list[tuple]:
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, keep_id, len(ids), i == ids.index(keep_id), digest)
            for i, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 3)]
)
def test_multi_round_tree_merge_matches_group_by_text(spark, keep, choose, fan_in):
    rng = Random(fan_in)
    texts = (str(rng.randrange(900)) if i % 3 else "flood" for i in range(3000))
    rows = EDGE_CASE_ROWS + [(rng.randrange(-5000, 5000), text, "s") for text in texts]
    result_df = find_duplicates(
        documents(spark, rows).repartition(8), keep=keep, fan_in=fan_in
    )
    assert_same_rows(result_df.drop("text_hash"), reference_exact_dedup(rows, choose))


def test_final_merge_round_is_distributed_across_partitions(spark):
    text_expr = "string(if(id % 3 = 0, 0, id % 1000))"
    exprs = (
        f"unhex(sha2({text_expr}, 256))",
        "1L AS n_bytes",
        f"xxhash64({text_expr})",
        "false",
        "id AS rank",
        "id",
        "1L",
    )
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        assert (
            max_partition_fraction(
                tree_merge_entries(spark.range(9000).selectExpr(*exprs), fan_in=8)
            )
            < 0.2
        )


def test_collision_check_shuffles_texts_once_without_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        collisions_df = find_digest_collisions(
            make_numbered_documents(spark, ["ab", "cd", "ab"]),
            spark.range(3).toDF("text_hash"),
        )
        plan = collisions_df._jdf.queryExecution().executedPlan().toString()
    join_to_scan_plan = re.search(r"LeftSemi.*?Scan", plan, re.DOTALL)[0]
    assert join_to_scan_plan.count("Exchange") == 1


def test_xxhash64_collision_alone_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    result_df = find_duplicates(make_numbered_documents(spark, ["ab", "cd", "ab"]))
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(0, 0), (1, 1), (2, 0)])


def test_digest_collisions_never_drop_distinct_documents(spark, monkeypatch):
    docs_df = make_numbered_documents(spark, ["ab", "cd", "ab"])
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda *_: F.lit("0" * 64))
    assert_same_rows(
        find_duplicates(docs_df).select("doc_id", "keep_id"), [(0, 0), (1, 1), (2, 0)]
    )
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    with pytest.raises(DigestCollisionError):
        find_duplicates(docs_df)
