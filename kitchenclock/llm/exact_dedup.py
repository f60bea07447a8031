"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its text digests into runs, which form the leaves of a binomial tree. Each round merges the runs of
``fan_in`` adjacent nodes: 2 gives the classic tree, and 8 covers three of its levels per shuffle. Merging keeps one
entry per text, so even a very large duplicate group contributes at most one entry per run.

A single tree would bottleneck on one final task. Each round therefore also splits the digest range into ``fan_in``
partitions, each with its own tree. Nodes exchange partitions, so the number and size of merges stay constant from the
first round to the last.
"""

import heapq
import struct
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from typing import Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kitchenclock.llm.balanced import skew_aware_lookup_join
from kitchenclock.llm.batches import ship_package, to_list
from kitchenclock.llm.documents import (
    select_documents,
    summarize_documents,
    text_or_empty,
)
from kitchenclock.session import get_shuffle_partitions
from kitchenclock.sources.storage import materialize

# Each run entry holds the deduplication key, the identifier of the row to keep, and the occurrence count.
DEDUP_KEY_FIELDS = ("digest", "n_bytes", "text_hash")
ENTRY_SCHEMA = "digest binary, n_bytes long, text_hash long, lacks_id boolean, rank long, keep_row long, copies long"
ENTRY_STRUCT = struct.Struct("<32sqq?qqq")
ENTRY_TYPES = (
    pa.binary(),
    pa.int64(),
    pa.int64(),
    pa.bool_(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
)

RUN_SCHEMA = "node long, part long, run binary"

# Target number of entries per merge, used to choose the number of leaves.
MERGE_ENTRIES = 250_000


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digests, which would wrongly drop one as a duplicate."""


def find_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and text_hash for each input row.

    Exactly one row is kept per group of identical texts, even if that row is itself duplicated: the one with the
    smallest or largest doc_id. Null and empty texts are equal. A null doc_id is kept only if the group has no other.

    At every level, entries with the same SHA-256 merge only if their lengths and a second, independent hash also match.
    ``compare_texts`` adds a final byte-by-byte comparison within each group, at the cost of a second scan.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # Bitwise NOT reverses integer ordering without overflow and is its own inverse.
    sort_key = F.col if keep == "smallest" else F.bitwise_not

    rows = summarize_documents(docs, **_digest_columns())
    id_columns = (
        F.col("doc_id").isNull().alias("lacks_id"),
        F.zeroifnull(sort_key("doc_id")).alias("rank"),
        "row",
    )
    groups = materialize(
        tree_merge_entries(
            rows.select(*DEDUP_KEY_FIELDS, *id_columns, F.lit(1).alias("copies")),
            fan_in,
        )
    )
    if compare_texts and (collision := find_digest_collisions(docs, groups).first()):
        raise DigestCollisionError(
            f"different texts have the SHA-256 {collision.digest.hex()}"
        )

    join_key = F.struct(*DEDUP_KEY_FIELDS).alias("text")
    survivors = groups.select(
        join_key,
        F.when(~F.col("lacks_id"), sort_key("rank")).alias("keep_id"),
        "keep_row",
        "copies",
    )
    is_unique = F.col("copies").isNull()
    return skew_aware_lookup_join(
        rows.select("row", "doc_id", join_key),
        survivors,
        "text",
        frequency="copies",
        spread_by="row",
    ).select(
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("text.digest")).alias("text_sha256"),
        "text.text_hash",
    )


def deduplicate_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the input rows that ``find_duplicates`` keeps with the given options, unchanged."""
    return select_documents(docs, find_duplicates(docs, **options).where("kept"))


def tree_merge_entries(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge a materialized DataFrame of entries and return the final entry for each duplicated text."""
    ship_package()
    n_leaves = max(
        get_shuffle_partitions(entries.sparkSession),
        -(-entries.count() // MERGE_ENTRIES),
    )
    n_rounds = next(rounds for rounds in count(1) if fan_in**rounds >= n_leaves)

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            leaf = (
                xxh64_intdigest(
                    f"{TaskContext.get().partitionId()} {batch_index}".encode()
                )
                % n_leaves
            )
            run = _deduplicate_sorted_entries(
                sorted(zip(*map(to_list, batch.columns), strict=True))
            )
            yield from _partition_run_for_parent(
                run, leaf // fan_in, fan_in
            ).to_batches()

    def merge_round(runs: DataFrame, n_partitions: int) -> DataFrame:
        def merge(received: pa.Table) -> pa.Table:
            return _partition_run_for_parent(
                _merge(received), received["node"][0].as_py() // fan_in, n_partitions
            )

        return runs.groupBy("node", "part").applyInArrow(merge, RUN_SCHEMA)

    runs = entries.mapInArrow(build_leaf_runs, RUN_SCHEMA)
    for level in range(2, n_rounds + 1):
        runs = merge_round(runs, fan_in**level)
    return runs.groupBy("part").applyInArrow(_merge_at_root, ENTRY_SCHEMA)


def find_digest_collisions(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the DEDUP_KEY_FIELDS of groups that contain different texts, using a full byte comparison.

    Map-side aggregation emits each distinct text once per task. Texts are shuffled by their 64-bit hash alone, so the
    join with the groups needs no second shuffle. A collected set has multiple texts only when that hash collides.
    """
    hashed = docs.select(
        F.xxhash64(text_or_empty()).alias("text_hash"), text_or_empty().alias("text")
    )
    texts_by_hash = hashed.groupBy("text_hash").agg(
        F.collect_set("text").alias("texts")
    )
    candidates = texts_by_hash.join(
        groups.select("text_hash"), "text_hash", "left_semi"
    )
    texts = candidates.select(
        "text_hash", F.explode("texts").alias("text")
    ).withColumns(_digest_columns())
    return texts.groupBy(*DEDUP_KEY_FIELDS).count().where("count > 1").drop("count")


def _deduplicate_sorted_entries(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the first entry per key, which has the smallest identifier, with the group's total occurrence count."""
    for _, group in groupby(entries, lambda entry: entry[: len(DEDUP_KEY_FIELDS)]):
        *first_fields, copies = next(group)
        yield *first_fields, copies + sum(entry[-1] for entry in group)


def _merge(received: pa.Table) -> Iterator[tuple]:
    return _deduplicate_sorted_entries(
        heapq.merge(*map(ENTRY_STRUCT.iter_unpack, received["run"].to_pylist()))
    )


def _partition_run_for_parent(
    run: Iterable[tuple], parent: int, n_partitions: int
) -> pa.Table:
    """Partition a sorted run into ``n_partitions`` equal digest ranges, each keyed by the parent node."""
    partitions = groupby(
        run, lambda entry: int.from_bytes(entry[0][:8]) * n_partitions >> 64
    )
    packed = {
        partition_id: b"".join(ENTRY_STRUCT.pack(*entry) for entry in entries)
        for partition_id, entries in partitions
    }
    schema = pa.schema({"node": pa.int64(), "part": pa.int64(), "run": pa.binary()})
    return pa.table(
        [[parent] * len(packed), list(packed), list(packed.values())], schema=schema
    )


def _merge_at_root(received: pa.Table) -> pa.Table:
    field_names = (field.split()[0] for field in ENTRY_SCHEMA.split(","))
    duplicates = [entry for entry in _merge(received) if entry[-1] > 1]
    return pa.Table.from_struct_array(
        pa.array(duplicates, pa.struct(zip(field_names, ENTRY_TYPES, strict=True)))
    )


def _digest_columns() -> dict[str, Column]:
    return {
        "digest": F.unhex(F.sha2(text_or_empty(), 256)),
        "n_bytes": F.octet_length(text_or_empty()).cast("long"),
    }
