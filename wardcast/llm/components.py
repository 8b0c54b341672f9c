"""Distributed connected components for clustering near-duplicate pairs.

Edges are rewritten, preserving connectivity, until each component is a star around its smallest node. Each iteration
redirects every edge from its parent to its grandparent, then contracts the edges within each partition.
These are the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), so even a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.skew import lookup_join
from wardcast.session import checkpoint

_LINKS_IN_MEMORY = 500_000


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `root` and `component_id`: the minimum `node` and `first_id` in each node's connected component.

    `nodes` has one row per `node` (a long) and is read multiple times. `edges` has two node columns and is undirected.
    """
    node_roots = compute_star_edges(edges).withColumnRenamed("parent", "root")
    labeled_nodes = checkpoint(
        nodes.join(node_roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_ids = labeled_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(labeled_nodes, component_ids, ["root"])


def compute_star_edges(edges: DataFrame) -> DataFrame:
    """Return one (node, parent) row per non-root node, where `parent` is the smallest node in its component."""
    edges = _contract_edges_locally(edges.toDF("node", "parent"))
    while (unconverged := checkpoint(_find_unconverged_nodes(edges))).count():
        redirected = lookup_join(
            edges, unconverged.toDF("parent", "grandparent"), ["parent"], "left"
        )
        redirected = redirected.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        edges = _contract_edges_locally(
            redirected.repartition("node").sortWithinPartitions("node")
        )
    return edges


def find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in the component of each node in `range(size)`, given the edges (`src`, `dst`)."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and degree > 1, with their smallest parent. Empty if all components are stars."""
    endpoints = edges.unionByName(
        edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("parent"), F.count("*").alias("degree")
    )
    return nodes.filter(F.col("parent").isNotNull() & (F.col("degree") > 1)).drop(
        "degree"
    )


def _contract_edges_locally(edges: DataFrame) -> DataFrame:
    """Contract edges within each partition.

    Each node keeps one parent per chunk, so high-degree nodes don't skew the next shuffle.
    """

    def build_star_batch(endpoints: np.ndarray) -> pa.RecordBatch:
        nodes, indices = np.unique(endpoints, return_inverse=True)
        parents = nodes[find_component_roots(len(nodes), *indices.reshape(2, -1))]
        return pa.record_batch(
            [nodes[nodes != parents], parents[nodes != parents]], ["node", "parent"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            edge_buffer = np.hstack(
                [edge_buffer, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
            )
            if edge_buffer.shape[1] >= _LINKS_IN_MEMORY:
                # Defer the last node's edges to the next chunk; otherwise its parents might never be merged.
                is_deferred = edge_buffer[0] == edge_buffer[0, -1]
                is_deferred &= not is_deferred.all()
                yield build_star_batch(edge_buffer[:, ~is_deferred])
                edge_buffer = edge_buffer[:, is_deferred]
        yield build_star_batch(edge_buffer)

    return checkpoint(edges.mapInArrow(contract_partition, "node long, parent long"))
