"""Distributed connected components for graphs too large for a single machine.

Two steps alternate until every component is a star centred on its smallest node. Each partition
contracts its local edges, then pointer jumping replaces each edge's smaller endpoint with that
endpoint's smallest neighbour. The number of iterations is logarithmic in component size
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.llm.workers import prepare_workers
from clickwake.plans.groups import join_lookup_table
from clickwake.plans.reuse import materialized

MAX_BUFFERED_BATCHES = 100


def _find_local_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given a 2 x n edge array of zero-based node indices."""
    roots = np.arange(num_nodes)
    while (unmerged_mask := edges[0] != edges[1]).any():
        edges = edges[:, unmerged_mask]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    return roots


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node into stars, buffering a bounded number of batches at a time."""
    pending_edge = np.empty((2, 0), np.int64)
    for chunk in itertools.batched(batches, MAX_BUFFERED_BATCHES):
        edges = np.hstack(
            [
                pending_edge,
                [
                    endpoints.to_numpy()
                    for endpoints in pa.Table.from_batches(chunk).columns
                ],
            ]
        )
        nodes, node_indices = np.unique(edges, return_inverse=True)
        roots = nodes[_find_local_roots(node_indices.reshape(edges.shape), len(nodes))]
        # The largest node may have more edges in later batches, so carry its edge over to the next chunk.
        contracted_edges, pending_edge = np.hsplit(
            np.stack([nodes, roots])[:, nodes != roots], [-1]
        )
        yield pa.record_batch(list(contracted_edges), ["node", "root"])
    yield pa.record_batch(list(pending_edge), ["node", "root"])


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges per partition, partitioning by the larger endpoint to avoid skew on the centre of a large star."""
    partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
    return materialized(
        partitioned_edges.mapInArrow(_contract_batches, "node BIGINT, root BIGINT"),
        "components",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS loose"))
        .where("loose")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given edges with integer columns `a` and `b`.

    Root nodes have no output row. Duplicate edges and self-loops are allowed.
    """
    prepare_workers(edges.sparkSession)
    edges = _contract_edges(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while not _is_star_forest(edges):
        next_roots = (
            edges.groupBy("node")
            .agg(F.min("root").alias("next"))
            .withColumnRenamed("node", "root")
        )
        edges = _contract_edges(
            join_lookup_table(edges, next_roots, "root", "node").selectExpr(
                "node", "coalesce(next, root) AS root"
            )
        )
    return edges
