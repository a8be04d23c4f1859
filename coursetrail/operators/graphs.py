"""Algorithms on undirected graphs, given as distinct edges ``low, high`` with ``low < high``.

Adjacency lists are never collected into a single row, so high-degree nodes are safe. Each iteration
is written to the shared checkpoint directory, so losing an executor costs at most one iteration.
A checkpoint is deleted once the next one is written.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.joins import lookup_join, tiled_join, union_all
from coursetrail.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)

_STEPS_BETWEEN_COLLAPSES = 6


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node, neighbour``, keeping its other columns."""
    directed_edges = edges.selectExpr(
        "*", "stack(2, low, high, high, low) AS (node, neighbour)"
    )
    return directed_edges.drop("low", "high")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its ``component``.

    Edges are rewired towards lower ids until each component is a star. The number of iterations is
    logarithmic in the path length (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014).
    """
    edges, changed = edges.select("low", "high"), True
    while changed:
        previous_edges = edges
        edges, changed = materialize_with_count(
            _small_star(_large_star(previous_edges)), "moved"
        )
        drop_materialized(previous_edges)
        logger.info("Components: %d edges moved", changed)
    return edges.selectExpr(
        "explode(array(low, high)) AS node", "low AS component"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "ifnull(lowest, low) AS low", "high", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(*named_exprs(lowest="min(low)"))
    rewired = lookup_join(edges, min_neighbours, ["high"]).selectExpr(
        "lowest AS low",
        "if(low = lowest, high, low) AS high",
        "moved OR low <> lowest AS moved",
    )
    return rewired.groupBy("low", "high").agg(*named_exprs(moved="max(moved)"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and exact ``core`` number.

    Estimates start at the node degree and are replaced by the h-index of the neighbours' estimates
    until convergence (Montresor et al., "Distributed k-Core Decomposition", 2013).
    """
    directed_edges = symmetrize_edges(edges.select("low", "high"))
    estimates = directed_edges.groupBy("node").agg(*named_exprs(core="count(*)"))
    checkpoint, previous_total = estimates, None
    for iteration in count(1):
        estimates, metrics = materialize_with_metrics(
            _compute_h_indices(directed_edges, estimates), total="sum(core)"
        )
        drop_materialized(checkpoint)
        checkpoint = estimates
        logger.info(
            "Cores: estimates sum to %s after step %d", metrics["total"], iteration
        )
        if metrics["total"] == previous_total:
            break
        previous_total = metrics["total"]
        if iteration % _STEPS_BETWEEN_COLLAPSES == 0:
            estimates = _collapse_chains(directed_edges, estimates)
    return estimates


def _with_neighbour_core(directed_edges: DataFrame, estimates: DataFrame) -> DataFrame:
    neighbour_estimates = estimates.selectExpr(
        "node AS neighbour", "core AS other_core"
    )
    return lookup_join(directed_edges, neighbour_estimates, ["neighbour"])


def _compute_h_indices(directed_edges: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute each node's h-index, windowing over distinct estimates rather than all neighbours."""
    estimate_counts = (
        _with_neighbour_core(directed_edges, estimates)
        .groupBy("node", "other_core")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("other_core"))
    )
    return (
        estimate_counts.withColumn("at_least", cumulative_count)
        .groupBy("node")
        .agg(
            *named_exprs(
                degree="max(at_least)", core="max(least(other_core, at_least))"
            )
        )
    )


def _collapse_chains(directed_edges: DataFrame, estimates: DataFrame) -> DataFrame:
    """Decrement estimates along whole chains at once instead of one node per iteration.

    A node's support is the number of neighbours with an equal or higher estimate. A node is critical
    if its support is at most its estimate, since losing any support lowers it. Connected critical
    nodes with the same estimate therefore all decrease if any already has too little support.
    """
    critical_nodes = materialize(
        _with_neighbour_core(directed_edges, estimates)
        .groupBy("node", "other_core")
        .count()
        .join(estimates, "node")
        .groupBy("node", "core")
        .agg(*named_exprs(support="sum(if(other_core >= core, count, 0))"))
        .where("support <= core")
    )
    chain_edges = (
        _with_neighbour_core(directed_edges.where("node < neighbour"), critical_nodes)
        .join(critical_nodes, "node")
        .where("core = other_core")
        .selectExpr("node AS low", "neighbour AS high")
    )
    chains = connected_components(materialize(chain_edges))
    unsupported_chains = (
        chains.join(critical_nodes.where("support < core"), "node")
        .select("component")
        .distinct()
    )
    decrements = lookup_join(chains, unsupported_chains, ["component"]).selectExpr(
        "node", "1 AS fall"
    )
    joined = estimates.join(decrements, "node", "left")
    return joined.selectExpr("node", "core - ifnull(fall, 0) AS core")


def multi_source_bfs(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Run a breadth-first search from multiple sources at once.

    ``sources`` has distinct ``origin, node`` rows. The result adds the minimum number of ``hops``
    and ``via``, the lowest-id neighbour one hop closer to the origin. Many origins can reach the
    same hub and each expand all its edges, so a tiled join distributes that step across tasks.
    """
    directed_edges = symmetrize_edges(edges.select("low", "high"))
    frontiers = [
        materialize(
            sources.selectExpr("origin", "node", "0 AS hops", "bigint(NULL) AS via")
        )
    ]
    for hops in range(1, max_hops + 1):
        expanded = tiled_join(
            frontiers[-1].select("origin", "node"), directed_edges, ["node"]
        ).selectExpr("origin", "neighbour AS node", f"{hops} AS hops", "node AS via")
        grouped = union_all([expanded, *frontiers[-2:]]).groupBy("origin", "node")
        frontier = grouped.agg(*named_exprs(hops="min(hops)", via="min(via)")).where(
            f"hops = {hops}"
        )
        frontiers.append(materialize(frontier))
    return union_all(frontiers)
