"""Connected components of a bipartite graph, such as genes linked by shared variants."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from locuslake.operators.joins import balanced_join
from locuslake.operators.sizing import materialize_for_broadcast
from locuslake.scratch import materialize

# Number of edges a task buffers in memory.
EDGES_PER_BLOCK = 1_000_000


def linked_groups(
    links: DataFrame, member_col: str, connector_cols: Sequence[str]
) -> DataFrame:
    """Group members that are transitively linked by shared connectors. Connectors containing a null are ignored.

    Returns one row per member with `component` (the smallest member in its group) and the group's `n_members` and
    `n_connectors`.
    """
    links = materialize(
        links.select(col(member_col).alias("node"), *connector_cols).distinct()
    )
    connectors = links.dropna(subset=list(connector_cols)).groupBy(*connector_cols)
    hubs = materialize(
        connectors.agg(F.min("node").alias("hub"), count("*").alias("n"))
    )
    # Linking each member to its connector's smallest member (the hub) gives the same components as linking all pairs.
    hub_edges = balanced_join(links, hubs.where("n > 1").drop("n"), connector_cols)
    labels = component_labels(
        hub_edges.select(col("node").alias("a"), col("hub").alias("b"))
    )

    # Count each connector once, at its hub.
    connector_counts = links.select("node", lit(0).alias("n")).unionByName(
        hubs.select(col("hub").alias("node"), lit(1).alias("n"))
    )
    nodes = (
        connector_counts.groupBy("node")
        .agg(F.sum("n").alias("n"))
        .join(labels, "node", "left")
    )
    nodes = materialize(nodes.withColumn("label", coalesce("label", "node")))
    components = nodes.groupBy("label").agg(
        F.min("node").alias("component"),
        count("*").alias("n_members"),
        F.sum("n").alias("n_connectors"),
    )
    return balanced_join(nodes, materialize_for_broadcast(components), "label").select(
        col("node").alias(member_col), "component", "n_members", "n_connectors"
    )


def component_labels(
    edges: DataFrame, edges_at_once: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Assign a connected component `label` to each `node` in the edge list (`a`, `b`), ignoring self-loops.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each step merges a node into the lowest-hash node known to be reachable from it. The candidates always include its
    direct neighbours, so the graph shrinks by a constant factor regardless of topology. Each task also computes local
    components within every block of edges it reads, so few steps are usually needed.
    """
    mappings = []
    edges = _materialize_distinct_edges(edges)
    while not edges.isEmpty():
        hashes = {f"rank_{end}": xxhash64(lit(len(mappings)), end) for end in "ab"}
        block_labels = _min_labels_per_block(edges.withColumns(hashes), edges_at_once)
        mapping = materialize(
            block_labels.groupBy("node").agg(
                F.min(struct("rank", "label"))["label"].alias("label")
            )
        )
        mappings.append(mapping)
        edges = _materialize_distinct_edges(
            _relabel(_relabel(edges, "a", mapping), "b", mapping)
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    while mappings:
        labels = _relabel(mappings.pop(), "label", materialize_for_broadcast(labels))
    return labels


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialize the result."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.where("a <> b").select(*endpoints).distinct())


def _min_labels_per_block(edges: DataFrame, edges_at_once: int) -> DataFrame:
    """For each edge block and `node`, return the `label` and `rank` of the minimum-rank node in its local component."""

    def label_block(block: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat(
            [
                block[[f"rank_{end}", end]].set_axis(["rank", "node"], axis=1)
                for end in "ab"
            ]
        )
        nodes = endpoints.drop_duplicates("node").sort_values(["rank", "node"])
        a, b = (pd.Index(nodes["node"]).get_indexer(block[end]) for end in "ab")
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        node_ids = nodes["node"].to_numpy()
        return pd.DataFrame(
            {
                "node": node_ids,
                "label": node_ids[root],
                "rank": nodes["rank"].to_numpy()[root],
            }
        )

    def label_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_at_once:
                yield label_block(pd.concat(block))
                block = []
        if block:
            yield label_block(pd.concat(block))

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInPandas(
        label_blocks, f"node {node_type}, label {node_type}, rank long"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(col("node").alias(column), col("label").alias("_new"))
    return (
        balanced_join(df, mapping, column, "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )
