"""Connected components by iterative graph contraction.

In each iteration, every task contracts its edges into local components, each represented by the
node with the lowest hash (its leader). A node assigned different leaders by different tasks links
those leaders, and these links form the next iteration's graph. Rehashing shrinks the graph by a
constant factor in expectation, regardless of its diameter (Bögeholz, Brand and Todor, 2020).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from rentmart.operators.joins import join_aggregate
from rentmart.sources.workspace import checkpoint

MAX_EDGES_IN_MEMORY = 2_000_000

# Four of a grid cell's eight neighbours; the other four are covered by symmetry.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label the non-isolated nodes of an undirected graph, given as two non-null bigint columns.

    Returns (node, component), where the component id is an arbitrary member node. A task contracts
    about ``edges_in_memory`` edges at a time, and a high-degree node's edges are split over tasks.
    Each iteration derives its task count from its edge count, and the last runs as a single task.
    """
    links = edges.toDF("a", "b").filter(col("a") != col("b"))
    label_history = []
    for seed in itertools.count():
        links = checkpoint(links)
        n_tasks = math.ceil(links.count() / edges_in_memory)
        if n_tasks <= 1:
            final_labels = checkpoint(
                _contract_edges(links.coalesce(1), seed, edges_in_memory)
            )
            label_history.append(final_labels.toDF("node", "component"))
            break
        partitioned = (
            _symmetrise_edges(links)
            .repartitionByRange(2 * n_tasks, "a", "b")
            .sortWithinPartitions("a")
        )
        memberships = checkpoint(_contract_edges(partitioned, seed, edges_in_memory))
        leaders = memberships.groupBy("node").agg(
            F.min("leader").alias("component"), F.max("leader").alias("last_leader")
        )
        label_history.append(leaders.select("node", "component"))
        conflicts = leaders.filter(col("component") != col("last_leader"))
        links = (
            memberships.join(conflicts, "node")
            .select(col("leader").alias("a"), col("component").alias("b"))
            .filter(col("a") != col("b"))
            .distinct()
        )

    labels = label_history.pop()
    for earlier_labels in reversed(label_history):
        next_labels = labels.toDF("via", "component")
        joined = join_aggregate(
            earlier_labels.toDF("node", "via"), next_labels, ["via"], "left"
        )
        labels = joined.select("node", coalesce("component", "via").alias("component"))
    return labels


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column. Each isolated node forms its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node)
    return nodes.join(labels, node, "left").withColumn(
        "component", coalesce("component", node)
    )


def build_star_edges(
    memberships: DataFrame, keys: Sequence[str], node: str
) -> DataFrame:
    """Connect each group's nodes with one edge from every node to the group's smallest node."""
    hubs = memberships.groupBy(*keys).agg(
        F.min(node).alias("hub"), F.max(node).alias("last")
    )
    multi_node_groups = hubs.filter(col("hub") != col("last"))
    return join_aggregate(memberships, multi_node_groups, keys).select(node, "hub")


def build_adjacent_cell_edges(cells: DataFrame, node: str) -> DataFrame:
    """Build edges between distinct grid cells (cell_y, cell_x) that share a side or a corner."""
    neighbour_coords = [
        struct(
            (col("cell_y") + dy).alias("cell_y"), (col("cell_x") + dx).alias("cell_x")
        )
        for dy, dx in FORWARD_NEIGHBOUR_OFFSETS
    ]
    neighbours = cells.select(
        col(node).alias("origin"), inline(array(*neighbour_coords))
    )
    return neighbours.join(cells, ["cell_y", "cell_x"]).select("origin", node)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reversed_edge)))


def _contract_edges(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Run one contraction step, returning (node, leader) for each node in each chunk of edges."""

    # Nested so that the code is serialised with the task and executors don't need this package.
    def find_leaders(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        nodes, first_idx, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[hash_a, hash_b][first_idx])
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "leader": nodes[parent]})

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_in_memory:
                yield find_leaders(chunk)
                chunk = []
        if chunk:
            yield find_leaders(chunk)

    hashes = [xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b")]
    return edges.select("a", "b", *hashes).mapInArrow(
        contract_chunks, "node bigint, leader bigint"
    )
