"""Weighted PageRank of an edge table with integer node ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.operators.groups import with_group_aggregates
from tailrace.session import broadcast_if_small, materialize

EDGES_PER_LANE = 10_000
ITERATIONS_PER_CHECKPOINT = 5

# Id of a virtual node that holds the base score shared by all nodes.
_ALL_NODES_SENTINEL = f"bigint({-(2**63)})"


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node, score, weight_in, weight_out`` for ``(source, target, weight)`` edges.

    Scores start at 1/N, and dangling nodes' scores are redistributed uniformly, so scores always
    sum to 1. Each score is stored as a per-node value plus a shared base score. This makes each
    iteration a single join and sum, with no global total to collect between iterations.
    """
    sums = {"total": "weight", "receivers": F.lit(1)}
    edges = materialize(with_group_aggregates(edges, ["source"], ["target"], sums=sums))
    nodes = materialize(_nodes(edges))
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(
        _salt_transitions(
            _build_transitions(edges, nodes, num_nodes, damping), nodes, num_nodes
        )
    )

    ranks = edges.sparkSession.sql(
        f"SELECT {_ALL_NODES_SENTINEL} AS node, {_count_salt_buckets(num_nodes)} AS lanes, 1d / {num_nodes} AS value"
    )
    for iteration in range(1, iterations + 1):
        salted_ranks = ranks.selectExpr(
            "node AS source", "value", "explode(sequence(1, lanes)) AS lane"
        )
        ranks = (
            salted_ranks.join(transitions, ["source", "lane"])
            .groupBy("target", "target_lanes")
            .agg(F.expr("sum(value * share)"))
            .toDF("node", "lanes", "value")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            ranks = materialize(ranks)
    base_score = ranks.filter(f"node = {_ALL_NODES_SENTINEL}").select("value").scalar()
    score = (F.zeroifnull("value") + base_score).alias("score")
    return nodes.join(ranks, "node", "left").select(
        "node", score, "weight_in", "weight_out"
    )


def _nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("""inline(array(
            struct(source AS node, 0 AS weight_in, weight AS weight_out, receivers),
            struct(target AS node, weight AS weight_in, 0 AS weight_out, 0 AS receivers)
        ))""")
    return endpoints.groupBy("node").agg(
        F.sum("weight_in").alias("weight_in"),
        F.sum("weight_out").alias("weight_out"),
        F.max("receivers").alias("receivers"),
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition matrix: the ``share`` of each source's value sent to each target."""
    edge_transitions = edges.selectExpr(
        "source", "target", f"{damping}d * weight / total AS share"
    )
    teleports = nodes.selectExpr(
        "node",
        _ALL_NODES_SENTINEL,
        f"IF(receivers = 0, 1, 1 - {damping}d) / {num_nodes}",
    )
    node_transitions = edge_transitions.union(teleports)
    # Every score includes the base score, so its transitions are the sum of all nodes' transitions.
    base_transitions = node_transitions.groupBy("target").agg(
        F.sum("share").alias("share")
    )
    return node_transitions.union(
        base_transitions.selectExpr(_ALL_NODES_SENTINEL, "target", "share")
    )


def _count_salt_buckets(out_degree: int) -> int:
    return math.ceil(out_degree / EDGES_PER_LANE)


def _salt_transitions(
    transitions: DataFrame, nodes: DataFrame, num_nodes: int
) -> DataFrame:
    """Salt the transitions of high out-degree nodes into ``lane`` buckets to avoid join skew."""
    hubs = broadcast_if_small(
        nodes.filter(f"receivers > {EDGES_PER_LANE}")
        .selectExpr("node", f"ceil(receivers / {EDGES_PER_LANE}) AS lanes")
        .union(
            nodes.sparkSession.sql(
                f"SELECT {_ALL_NODES_SENTINEL}, {_count_salt_buckets(num_nodes)}"
            )
        )
    )
    for endpoint in ("source", "target"):
        transitions = transitions.join(
            hubs.toDF(endpoint, f"{endpoint}_lanes"), endpoint, "left"
        )
    return transitions.selectExpr(
        "source",
        "1 + pmod(xxhash64(target), nvl(source_lanes, 1)) AS lane",
        "target",
        "nvl(target_lanes, 1) AS target_lanes",
        "share",
    )
