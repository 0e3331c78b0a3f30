"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import Lookup, join_lookups
from tillbook.storage import (
    CheckpointFn,
    checkpoint_as_table,
    checkpoint_with_metrics,
    make_table_checkpointer,
)


def connected_components(
    edge_list: DataFrame, keep: CheckpointFn = checkpoint_as_table
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, ignoring self-loops.

    Each round merges every node into the lowest-hashing node among itself and its neighbours. A
    round removes a constant fraction of the nodes on average, so even long chains take O(log n)
    rounds. ``keep`` checkpoints the deduplicated edges.
    """
    edges, edge_count = _materialize_edges(edge_list, keep)
    if not edge_count:
        return edges.toDF("node", "component")
    rounds = []
    while edge_count:
        keep = make_table_checkpointer(edge_count)
        merges = Lookup.of(
            _choose_merge_targets(edges, seed=len(rounds)), "node", keep=keep
        )
        rounds.append(merges)
        lookups = [
            _rename_columns(merges, endpoint, f"new_{endpoint}")
            for endpoint in ("a", "b")
        ]
        edges, edge_count = _materialize_edges(
            join_lookups(edges, lookups).select("new_a", "new_b"), keep
        )

    labels = rounds.pop()
    for merges in reversed(rounds):
        labels = _propagate_labels(merges, labels)
    return labels.rows


def _materialize_edges(
    edge_list: DataFrame, keep: CheckpointFn
) -> tuple[DataFrame, int]:
    edges = edge_list.toDF("a", "b").where("a <> b")
    canonical = edges.select(F.least("a", "b"), F.greatest("a", "b")).toDF("a", "b")
    checkpointed, metrics = checkpoint_with_metrics(
        canonical.distinct(), keep, n=F.count("*")
    )
    return checkpointed, metrics["n"]


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        # The first round orders by name, which at once collapses stars centred on their least node.
        rank = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("name"))

    min_endpoint = F.least(rank_endpoint("a"), rank_endpoint("b")).alias("first")
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    return candidates.groupBy("node").agg(F.min("first")["name"].alias("component"))


def _propagate_labels(merges: Lookup, later_labels: Lookup) -> Lookup:
    """Resolve one round's nodes to their final components, using the labels from later rounds."""
    joined = _rename_columns(later_labels, "component", "final").join_to(
        merges.rows, "left"
    )
    label = F.coalesce("final", "component").alias("component")
    return Lookup.of(
        joined.select("node", label),
        "node",
        keep=make_table_checkpointer(merges.row_count),
    )


def _rename_columns(merges: Lookup, node_alias: str, component_alias: str) -> Lookup:
    return merges.selecting(
        F.col("node").alias(node_alias), F.col("component").alias(component_alias)
    )
