"""Build and analyze the graph of linked accounts."""

from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.graphs import (
    connected_components,
    core_numbers,
    multi_source_bfs,
)
from coursetrail.operators.joins import lookup_join
from coursetrail.operators.ranking import top_per_key
from coursetrail.plans.scope import select_logins
from coursetrail.storage.scratch import materialize

MAX_PRIVATE_USERS = 10


def account_links(logs: DataFrame, max_users: int = MAX_PRIVATE_USERS) -> DataFrame:
    """Find user pairs sharing a private IP or session, meaning one with at most ``max_users``.

    At most ``max_users + 1`` users are collected per identifier. That is enough to classify an IP
    as public, and bounds the list size for gateways with many users.
    """
    identifier_keys = ["is_address", "value"]
    unpivot_expr = "stack(2, true, remote_ip, false, session_id) AS (is_address, value)"
    user_identifiers = logs.selectExpr("user_id", unpivot_expr).where(
        "user_id IS NOT NULL AND value <> ''"
    )
    private_identifiers = (
        top_per_key(
            user_identifiers.distinct(),
            identifier_keys,
            ["user_id"],
            max_users + 1,
            "_rank",
        )
        .groupBy(*identifier_keys)
        .agg(*named_exprs(users="collect_list(user_id)"))
        .where(f"size(users) > 1 AND size(users) <= {max_users}")
    )
    return (
        private_identifiers.selectExpr("*", "explode(users) AS user_a")
        .selectExpr("*", "explode(users) AS user_b")
        .where("user_a < user_b")
        .groupBy("user_a", "user_b")
        .agg(
            *named_exprs(
                shared_addresses="count_if(is_address)",
                shared_sessions="count_if(NOT is_address)",
            )
        )
    )


def build_link_edges(links: DataFrame) -> DataFrame:
    """Materialize the links as an edge list for the graph operators."""
    return materialize(links.selectExpr("user_a AS low", "user_b AS high"))


def find_linked_components(links: DataFrame) -> DataFrame:
    """Return each linked user's connected component, with its size and link count."""
    edges = build_link_edges(links)
    out_degrees = edges.groupBy(*named_exprs(node="low")).count()
    members = connected_components(edges).selectExpr("node", "component AS group_id")
    component_stats = (
        members.join(out_degrees, "node", "left")
        .groupBy("group_id")
        .agg(*named_exprs(group_size="count(*)", group_links="sum(count)"))
    )
    return lookup_join(members, component_stats, ["group_id"]).selectExpr(
        "node AS user_id", *component_stats.columns
    )


def compute_link_core_numbers(links: DataFrame) -> DataFrame:
    """Compute each linked user's k-core number, which is high in dense clusters and 1 in chains."""
    return core_numbers(build_link_edges(links)).selectExpr(
        "node AS user_id", "degree AS links", "int(core) AS core_number"
    )


def compute_link_distances(
    links: DataFrame, requests: DataFrame, pseudonyms: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Find accounts within ``max_hops`` of each valid request's login, searching once per login."""
    source_logins = select_logins(pseudonyms, requests.select("username").distinct())
    reachable = multi_source_bfs(
        build_link_edges(links),
        source_logins.selectExpr("username AS origin", "user_id AS node"),
        max_hops,
    )
    request_origins = requests.selectExpr("request_id", "username AS origin")
    return reachable.join(request_origins, "origin").selectExpr(
        "request_id", "node AS user_id", "hops", "via AS via_user_id"
    )
