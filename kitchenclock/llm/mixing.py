"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many passes as its target requires, and split into fixed-size
token blocks. Slot i of the mix is assigned to the source whose cumulative weight interval contains the i-th van der
Corput point, and a source's n-th slot receives its n-th shuffled block. The points cover every interval evenly, so the
proportions hold locally as well as overall: any contiguous range of slots is off by at most a few blocks per source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.llm.balanced import skew_aware_lookup_join, with_exclusive_prefix_sum
from kitchenclock.llm.documents import (
    select_documents,
    summarize_documents,
    text_or_empty,
)
from kitchenclock.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bin size, in blocks, for the range join of points to sources. It also bounds the number of sources per bin.
BLOCKS_PER_CELL = 64


class MixPlan(NamedTuple):
    """The plan for a data mix.

    ``documents`` has one row per input row: row, doc_id, text_hash, source, size, source_size and target. ``pieces``,
    ordered by slot and position, defines the mix: each piece is n_tokens of document ``row``, starting at first_token.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the documents with ``taken`` (tokens in the mix, including repeats) and ``first_slot`` (null if unused)."""
        doc_usage = self.pieces.groupBy("row").agg(
            F.sum("n_tokens").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(doc_usage, "row", "left").withColumn(
            "taken", F.zeroifnull("taken")
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per occurrence in the mix, in no particular order.

        At most one document per source is truncated at the target. That occurrence counts if at least half is sampled.
        """
        n_repeats = F.round(F.try_divide("taken", "size")).cast("int")
        sampled = self.usage().withColumn(
            "time", F.explode(F.array_repeat(F.lit(0), n_repeats))
        )
        return select_documents(docs, sampled, "source")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_passes: int = 3,
    block_tokens: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a deterministic mix of ``share`` times the total token count, using a DataFrame of source and weight.

    ``size`` is a document's token count and defaults to its word count. No document is sampled more than ``max_passes``
    times. Each source contributes exactly its target, rounded to a whole token, so one of its blocks may be partial.

    Null is treated as a regular source. Sources without a positive weight and documents without tokens are never
    sampled. Duplicate rows are treated as separate documents.
    """
    if share < 0 or max_passes < 1 or block_tokens < 1:
        raise ValueError(
            "share must not be negative, and max_passes and block_tokens must be at least 1"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) if size is None else size
    )
    rows = summarize_documents(
        docs,
        source=F.col("source").cast("string"),
        size=F.greatest(size, F.lit(0)).cast("long"),
    )

    source_sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = compute_source_targets(
        source_sizes, weights, share, max_passes
    ).withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "n_blocks", F.expr(f"(quota + {block_tokens - 1}) div {block_tokens}")
    )
    sources = materialize(
        with_exclusive_prefix_sum(
            sources, "first_block", F.col("n_blocks"), order_by=["source"]
        )
    )

    documents = skew_aware_lookup_join(
        rows, sources, "source", frequency="n_docs", spread_by="row"
    )
    pieces = _split_into_blocks(documents, block_tokens, seed).join(
        _schedule_blocks(sources, block_tokens, seed), "block"
    )
    return MixPlan(
        documents.select(
            "row", "doc_id", "text_hash", "source", "size", "source_size", "target"
        ),
        pieces.select(
            "slot", "position", "source", "row", "doc_id", "first_token", "n_tokens"
        ),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return source and weight, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = materialize(docs.select(F.col("source").cast("string")).distinct())
    ranked = with_exclusive_prefix_sum(
        sources, "rank", F.lit(1), order_by=[F.asc_nulls_last("source")]
    )
    return ranked.select(
        "source",
        F.get(F.lit(list(cycle)), (F.col("rank") % len(cycle)).cast("int")).alias(
            "weight"
        ),
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_passes: int
) -> DataFrame:
    """Add weight and target columns to a DataFrame of source and source_size.

    Targets are proportional to the weights and capped at ``max_passes`` times the source size. Any excess is
    redistributed among the uncapped sources.
    """
    weights = weights.groupBy(F.col("source").cast("string").alias("weighed")).agg(
        F.max("weight").alias("weight")
    )
    sources = source_sizes.join(
        weights, F.col("source").eqNullSafe(F.col("weighed")), "left"
    ).drop("weighed")
    sources = materialize(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    token_cap = F.col("source_size") * max_passes

    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= token_cap
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, token_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            *map(F.zeroifnull, sums)
        ).first()
        next_tokens_per_weight = (
            (share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * tokens_per_weight, token_cap)
            )
        tokens_per_weight = next_tokens_per_weight


def van_der_corput(index: Column, n_bits: int) -> Column:
    """Return the van der Corput point at ``index`` scaled by 2 ** n_bits, i.e. the bit-reversed index."""
    bits = F.lpad(F.bin(index), max(n_bits, 1), "0")
    return F.conv(F.reverse(bits), 2, 10).cast("long")


def _schedule_blocks(sources: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Assign a slot to each block.

    Cumulative weights are measured in blocks. The first 2 ** k points are a permutation of the integers below 2 ** k,
    so each source gets exactly one slot per block. Slots whose points fall beyond the last source are left unused.
    """
    n_blocks = sources.agg(F.sum("n_blocks")).first()[0] or 0
    n_bits = max(n_blocks - 1, 0).bit_length()
    slots = sources.sparkSession.range(2**n_bits).toDF("slot")
    points = slots.withColumn("point", van_der_corput(F.col("slot"), n_bits)).where(
        F.col("point") < n_blocks
    )

    source_ranges = sources.where("n_blocks > 0").withColumn(
        "last_block", F.expr("first_block + n_blocks - 1")
    )
    bins = F.expr(
        f"sequence(first_block div {BLOCKS_PER_CELL}, last_block div {BLOCKS_PER_CELL})"
    )
    join_condition = F.expr(
        f"point div {BLOCKS_PER_CELL} = cell AND point BETWEEN first_block AND last_block"
    )
    assigned_points = points.join(
        source_ranges.withColumn("cell", F.explode(bins)), join_condition
    )
    assigned_points = materialize(
        assigned_points.select("slot", "point", "first_block", "source_size")
    )

    def rank_within_source(df: DataFrame, *order_by: Column | str) -> DataFrame:
        return with_exclusive_prefix_sum(
            df, "rank", F.lit(1), group_by=["first_block"], order_by=order_by
        )

    # A source's points double as its block IDs. Shuffle them within each pass so that repeated data comes last.
    pass_index = F.expr(f"(point - first_block) * {block_tokens} div source_size")
    blocks = assigned_points.select(
        "first_block", F.col("point").alias("block"), pass_index.alias("pass")
    )
    blocks = rank_within_source(
        blocks, "pass", F.xxhash64(F.lit(seed), "block"), "block"
    )
    slots = rank_within_source(assigned_points.select("first_block", "slot"), "slot")
    return slots.join(blocks, ["first_block", "rank"]).select("block", "slot")


def _split_into_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Split documents at block boundaries and return each piece with its block and its position within that block."""
    passes = F.explode(F.expr("sequence(0, (quota - 1) div source_size)")).alias("pass")
    doc_passes = documents.where("size > 0 AND quota > 0")
    doc_passes = materialize(
        doc_passes.select(
            "row",
            "doc_id",
            "text_hash",
            "source",
            "size",
            "quota",
            "first_block",
            passes,
        )
    )
    shuffle_order = [
        "pass",
        F.xxhash64(F.lit(seed), "pass", "doc_id", "text_hash"),
        "size",
        "row",
    ]
    doc_offsets = with_exclusive_prefix_sum(
        doc_passes,
        "start",
        F.col("size"),
        group_by=["first_block"],
        order_by=shuffle_order,
    )
    doc_offsets = doc_offsets.where("start < quota").withColumn(
        "stop", F.least(F.col("start") + F.col("size"), "quota")
    )

    block_indices = F.expr(
        f"sequence(start div {block_tokens}, (stop - 1) div {block_tokens})"
    )
    block_start = F.col("nth") * block_tokens
    piece_start = F.greatest("start", block_start)
    return doc_offsets.withColumn("nth", F.explode(block_indices)).withColumns(
        {
            "block": F.col("first_block") + F.col("nth"),
            "position": piece_start - block_start,
            "first_token": piece_start - F.col("start"),
            "n_tokens": F.least("stop", block_start + block_tokens) - piece_start,
        }
    )
