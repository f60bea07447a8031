"""Graph algorithms over DataFrames.

Both algorithms take O(log n) iterations. Each iteration is materialized, which truncates the lineage and tolerates
executor loss. All joins are between materialized tables, so Spark broadcasts a side that is small and otherwise splits
the skewed partitions of high-degree nodes.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenclock.sources.storage import materialize


def resolve_successor_chains(successors: DataFrame) -> DataFrame:
    """Follow ``successor`` links from every ``node`` to a terminal node. Expects at most one row per node.

    Returns node, end and hops; the last two are null if the chain runs into a cycle. Uses pointer jumping, doubling
    the jump length on each iteration. While any acyclic chain is unresolved, each iteration resolves at least one, so
    once progress stops only chains with cycles remain. Resolved chains are not written again.
    """
    pending = materialize(
        successors.selectExpr("node", "successor AS end", "1L AS hops", "false AS done")
    )
    resolved, pending_count = pending.limit(0), None
    while True:
        next_jumps = resolved.unionByName(pending).toDF(
            "end", "next_end", "next_hops", "next_done"
        )
        doubled = pending.join(next_jumps, "end", "left").select(
            "node",
            F.coalesce("next_end", "end").alias("end"),
            (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
            F.coalesce("next_done", F.lit(True)).alias("done"),
        )
        jumps = materialize(doubled)
        resolved = resolved.unionByName(jumps.where("done"))
        pending = jumps.where("NOT done")
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count in (0, previous_count):
            return resolved.drop("done").unionByName(
                pending.select("node"), allowMissingColumns=True
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node linked to another by an undirected edge (``a``, ``b``) with its component's representative node.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020): each
    node merges into whichever of itself and its neighbours has the smallest hash, and the graph shrinks by a constant
    factor per iteration until no edges remain.
    """
    merges = []
    for seed in count():
        non_loop_edges = edges.where(F.col("a") != F.col("b"))
        edges = materialize(
            non_loop_edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
        merges.append(materialize(_select_merge_targets(edges, seed)))
        edges = _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])

    labels = edges.toDF("node", "component")
    for merge in reversed(merges):
        labels = _relabel(merge, "component", labels)
    return labels


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_nodes).alias("winner"),
    )
    return candidates.groupBy("node").agg(F.min("winner")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    joined = df.join(labels.toDF(column, "label"), column, "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)
