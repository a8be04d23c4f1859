"""Partition the link graph into communities small enough to review as a single case.

Clustering is agglomerative, starting with one community per account. In each iteration, every
community selects its closest neighbour as a merge target. Mutual targets merge and, up to the size
limit, absorb other communities that selected one of them and share enough of their own edge weight
with it. Closeness is normalized by the communities' own edge weight rather than the whole graph's,
so the result is independent of the number of unrelated accounts. The closest pair overall is always
mutual, so every iteration merges at least one pair and the loop ends when no targets remain.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct, xxhash64

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.graphs import symmetrize_edges
from coursetrail.operators.joins import lookup_join
from coursetrail.operators.ranking import first_per_key, top_per_key
from coursetrail.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)


def account_communities(
    links: DataFrame, max_size: int = 25, min_share: float = 0.1
) -> DataFrame:
    """Assign every linked user to one connected community of at most ``max_size`` users.

    Two communities merge only if the weight between them is at least ``min_share`` of the smaller
    volume (total edge weight), so dense clusters joined by a weak link stay separate. Each row has
    the community's size and density, and the user's internal and external link counts.
    """
    weight_expr = "log2(1 + shared_addresses + 2 * shared_sessions)"
    edges = links.selectExpr(
        "user_a AS low", "user_b AS high", f"bigint(100 * {weight_expr}) AS weight"
    )
    directed_edges = symmetrize_edges(materialize(edges))
    members = directed_edges.groupBy("node").agg(
        *named_exprs(community="node", size="1L", volume="sum(weight)")
    )
    while True:
        targets, target_count = materialize_with_count(
            _select_merge_targets(directed_edges, members, max_size, min_share)
        )
        if not target_count:
            return _compute_community_stats(directed_edges, members)
        previous_members = members
        members = materialize(_merge_communities(members, targets, max_size))
        drop_materialized(previous_members, targets)


def _with_communities(directed_edges: DataFrame, members: DataFrame) -> DataFrame:
    neighbours = members.selectExpr(
        "node AS neighbour",
        "community AS other",
        "size AS other_size",
        "volume AS other_volume",
    )
    return lookup_join(
        lookup_join(directed_edges, members, ["node"]), neighbours, ["neighbour"]
    )


def _select_merge_targets(
    directed_edges: DataFrame, members: DataFrame, max_size: int, min_share: float
) -> DataFrame:
    """Select each community's closest eligible neighbour.

    The ranking is symmetric, so the locally closest pair always select each other.
    """
    candidates = (
        _with_communities(directed_edges, members)
        .where(f"community <> other AND size + other_size <= {max_size}")
        .groupBy("community", "size", "volume", "other", "other_volume")
        .agg(*named_exprs(weight="sum(weight)"))
        .where(f"weight >= {min_share} * least(volume, other_volume)")
        .selectExpr(
            "*",
            f"weight >= {min_share} * volume AS depends",
            "weight / sqrt(double(volume) * other_volume) AS closeness",
            "array(least(community, other), greatest(community, other)) AS pair",
        )
    )
    return first_per_key(
        candidates, ["community"], [desc("closeness"), xxhash64("pair"), "pair"]
    )


def _merge_communities(
    members: DataFrame, targets: DataFrame, max_size: int
) -> DataFrame:
    mutual_pairs = targets.groupBy("pair").count().where("count = 2")
    seeds = mutual_pairs.selectExpr("pair AS seed", "explode(pair) AS other")
    candidates = targets.join(seeds, "other").where("pair = seed OR depends")
    order_by = [expr("pair <> seed"), desc("closeness"), "community"]
    seed_window = Window.partitionBy("seed")
    merged = struct(
        F.min("community").over(seed_window).alias("community"),
        F.sum("size").over(seed_window).alias("size"),
        F.sum("volume").over(seed_window).alias("volume"),
    )
    reassignments = (
        top_per_key(candidates, ["seed"], order_by, max_size, "turn")
        .withColumn("filled", F.sum("size").over(seed_window.orderBy("turn")))
        .where(f"filled <= {max_size}")
        .select("community", merged.alias("merged"))
    )
    return members.join(reassignments, "community", "left").selectExpr(
        "node",
        *(f"ifnull(merged.{c}, {c}) AS {c}" for c in ("community", "size", "volume")),
    )


def _compute_community_stats(
    directed_edges: DataFrame, members: DataFrame
) -> DataFrame:
    user_stats = (
        _with_communities(directed_edges, members)
        .groupBy(
            *named_exprs(
                user_id="node", community_id="community", community_size="size"
            )
        )
        .agg(
            *named_exprs(
                links_inside="count_if(community = other)",
                links_outside="count_if(community <> other)",
            )
        )
    )
    internal_degree_sum = F.sum("links_inside").over(Window.partitionBy("community_id"))
    return user_stats.withColumn("ends", internal_degree_sum).selectExpr(
        "user_id",
        "community_id",
        "community_size",
        "ends DIV 2 AS community_links",
        "ends / greatest(community_size * (community_size - 1), 1) AS density",
        "links_inside",
        "links_outside",
    )
