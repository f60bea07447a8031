"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kitchenclock.llm.balanced import skew_aware_lookup_join
from kitchenclock.llm.batches import map_texts, to_bytes
from kitchenclock.llm.documents import select_documents, summarize_documents
from kitchenclock.llm.multi_index import find_spanning_edges
from kitchenclock.operators.graph import connected_components
from kitchenclock.sources.storage import materialize

HASH_SEED = 42

# Number of shingle hashes unpacked into bits at a time. Each takes 64 bytes once unpacked.
VOTING_SHINGLES = 65_536


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int | None = None,
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, fingerprint, component_id, kept and text_hash for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. component_id is the smallest
    doc_id in the document's connected component, or null if all of them are null. Exactly one row with that doc_id is
    kept, even if it is duplicated. Texts without words have fingerprint 0, which is matched like any other.

    Only distinct fingerprints are searched, so exact duplicates add no search cost. ``n_segments`` affects performance
    but not the result.
    """
    summaries = summarize_documents(
        docs, fingerprint=fingerprint("text", shingle_words)
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash", "row"
    )
    fingerprints = summaries.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_docs")
    )
    fingerprints = materialize(fingerprints)

    components = connected_components(
        find_spanning_edges(
            fingerprints.select("fingerprint"), max_distance, n_segments
        )
    )
    clustered = materialize(
        fingerprints.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = clustered.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("n_prints")
    )
    with_representative = skew_aware_lookup_join(
        clustered,
        materialize(representatives),
        "component",
        frequency="n_prints",
        spread_by="fingerprint",
    )

    # Most documents have no duplicates and are their own representative, so omit them from the lookup table.
    lookup = fingerprints.join(
        with_representative.select("fingerprint", "leader"), "fingerprint", "left"
    )
    lookup = lookup.where("n_docs > 1 OR leader IS NOT NULL").withColumn(
        "leader", F.coalesce("leader", "first")
    )
    joined = skew_aware_lookup_join(
        summaries,
        materialize(lookup.drop("first")),
        "fingerprint",
        frequency="n_docs",
        spread_by="row",
    )
    representative = F.coalesce("leader", sort_key)
    is_kept = (representative["row"] == F.col("row")).alias("kept")
    return joined.select(
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        is_kept,
        "text_hash",
    )


def deduplicate_by_simhash(docs: DataFrame, **options) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` keeps with the given options, unchanged."""
    return select_documents(docs, find_near_duplicates(docs, **options).where("kept"))


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text as a long.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles, counting duplicates. Words are
    split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text.lower().split(), shingle_words)
                for text in to_bytes(texts)
            ],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, text, "long")


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTING_SHINGLES):
        bits = np.unpackbits(hashes[start : start + VOTING_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
