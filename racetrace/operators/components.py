"""Connected components by iterative edge contraction within partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.storage.workspace import materialize
from racetrace.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Each task contracts its edges in chunks of this size to bound memory use.
_EDGES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges (``a``, ``b``) with its ``component`` and the component's ``size``.

    A component is identified by its smallest node id.
    """
    labels = materialize(compute_component_labels(edges), "components")
    sizes = materialize(
        labels.groupBy("component").agg(*alias_exprs(size="count(*)")), "sizes"
    )
    return labels.join(sizes, "component").select("node", "component", "size")


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected bigint edges (``a``, ``b``) with the smallest node id in its component.

    Pass isolated nodes as self-loops. In each iteration, every task contracts its edges to one root per local
    component. Roots that share a node are then connected to form the next, smaller graph. Edges are partitioned by
    the endpoint with the higher hash; salting the hash per iteration shrinks even a path graph by a constant factor.
    Adaptive query execution splits the edges of a high-degree node across several tasks.
    """
    levels = []
    while not levels or not edges.isEmpty():
        partition_key_expr = f"if(xxhash64(a, {len(levels)}) > xxhash64(b, {len(levels)}), a, b) AS dealt_to"
        partitioned_edges = edges.selectExpr(partition_key_expr, "a", "b").hint(
            "rebalance", "dealt_to"
        )
        # Sort so that a retried task builds the same chunks and emits the same roots.
        sorted_edges = partitioned_edges.sortWithinPartitions(
            *partitioned_edges.columns
        ).drop("dealt_to")
        roots = sorted_edges.mapInArrow(
            _contract_edges, "node bigint, root bigint"
        ).groupBy("node")
        levels.append(
            materialize(
                roots.agg(
                    *alias_exprs(component="min(root)", roots="collect_set(root)")
                ),
                "roots",
            )
        )
        edges = (
            levels[-1]
            .selectExpr("component AS a", "explode(roots) AS b")
            .where("a != b")
        )

    labels = levels.pop().select("node", "component")
    while levels:
        merged = levels.pop().join(
            labels.toDF("component", "merged"), "component", "left"
        )
        labels = merged.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)`` by the edges (``src``, ``dst``)."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return parents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_edge_chunks(batches):
        nodes, node_idx = np.unique(
            np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()]),
            return_inverse=True,
        )
        roots = find_component_roots(*np.split(node_idx, 2), len(nodes))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _iter_edge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
