"""Connected components by randomized graph contraction.

Each iteration maps every node to a representative of its neighbourhood and rewrites the edges to link
representatives. Representatives are chosen by a hash that is reseeded in each iteration, so the graph
shrinks by a constant factor regardless of its shape, and even a long chain converges in O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.joins import lookup
from tieout.shipping import ship_package
from tieout.storage.scratch import materialize


def union_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node, given its current root and new edges as 2 x N ``endpoints``."""
    # Union-find: link each edge's larger root to its smaller one and compress paths until both endpoints share a root.
    roots, endpoints = roots.copy(), roots[endpoints]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any single partition of the edges."""

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "neighbour") for batch in batch_list]
        )
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(encoded.dictionary), "int64")
        hashes[codes] = np.concatenate(
            [
                batch[column]
                for column in ("node_hash", "neighbour_hash")
                for batch in batch_list
            ]
        )
        hash_order = np.argsort(hashes)
        roots = union_roots(
            np.arange(len(hashes)), np.argsort(hash_order)[codes].reshape(2, -1)
        )
        nodes = encoded.dictionary.take(hash_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(roots),
                "hash": hashes[hash_order][roots],
            }
        )

    ship_package(edges.sparkSession)
    node_type = edges.schema["node"].dataType.simpleString()
    return (
        edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) as (node, neighbour)"
        )
        .hint("rebalance", "node")
        .withColumns(
            {
                f"{column}_hash": F.xxhash64(F.lit(seed), column)
                for column in ("node", "neighbour")
            }
        )
        .mapInArrow(
            find_partition_roots, f"node {node_type}, root {node_type}, hash bigint"
        )
        .groupBy("node")
        .agg(F.min(F.struct("hash", "root"))["root"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup(df, label_mapping, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(node, neighbour)`` edge list with its ``component``.

    Each task holds only its own partition of the edges in memory. The rebalance hint keeps partitions
    to the advisory size, even for high-degree nodes.
    """
    label_stack = []
    edges = edges.select("node", "neighbour").distinct()
    while not label_stack or not edges.isEmpty():
        label_stack.append(
            materialize(_find_local_representatives(edges, seed=len(label_stack)))
        )
        contracted = _relabel(
            _relabel(edges, "node", label_stack[-1]), "neighbour", label_stack[-1]
        )
        edges = materialize(contracted.where("node != neighbour").distinct())
    labels = label_stack.pop()
    while label_stack:
        labels = _relabel(label_stack.pop(), "component", labels)
    return labels
