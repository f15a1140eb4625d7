"""Connected components of an edge table with integer node ids."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.operators.groups import with_group_aggregates
from tailrace.session import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CONTRACTION = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, component_size`` for each node in ``(source, target)`` edges.

    Edges are undirected, and a self-loop adds a node without connecting it to any other. Each
    component is labeled with its minimum node id.
    """
    labels = component_labels(edges)
    sized = with_group_aggregates(
        labels, ["component"], ["node"], sums={"component_size": F.lit(1)}
    )
    return sized.select("node", "component", "component_size")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` like ``connected_components``, without component sizes.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even on long chains. Each
    partition's edges are contracted locally before every step, which saves most iterations.
    """
    links = edges.selectExpr("bigint(source) AS node", "bigint(target) AS parent")
    for star_step in cycle((_large_star, _small_star)):
        rebalanced = links.hint("rebalance", "node")
        links = materialize(
            rebalanced.mapInArrow(_contract_batches, "node bigint, parent bigint")
        )
        if _is_forest_of_stars(links):
            break
        links = star_step(links)
    return links.distinct().toDF("node", "component")


def union_find(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node id in each node's component, given edges ``left[i], right[i]``.

    Each vectorized pass attaches every edge's larger root to the smaller, then compresses paths.
    """
    root = np.arange(num_nodes)
    while left.size:
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges in chunks of bounded size."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_PER_CONTRACTION:
            yield _contract(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield _contract(buffer)


def _contract(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return one edge per node, pointing to the minimum node id in its local component."""
    endpoints = [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    root = union_find(*node_indices.reshape(2, -1), len(nodes))
    return pa.record_batch([nodes, nodes[root]], names=["node", "parent"])


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node has exactly one parent and every parent is a root."""
    candidates = links.selectExpr("explode(array(node, parent)) AS node", "parent")
    conflicts = candidates.groupBy("node").agg(
        F.expr("min(parent) != max(parent) AS disputed")
    )
    return conflicts.filter("disputed").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each edge to the minimum of its parent and that parent's own parents."""
    edges_by_endpoint = links.selectExpr(
        "node", "parent", "posexplode(array(parent, node)) AS (side, centre)"
    )
    stars = with_group_aggregates(
        edges_by_endpoint, ["centre"], ["node", "parent"], minima={"least": "parent"}
    )
    return stars.filter("side = 0").selectExpr("node", "least AS parent")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent."""
    stars = with_group_aggregates(
        links.distinct(), ["node"], ["parent"], minima={"least": "parent"}
    )
    return stars.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )
