"""Find accounts with near-identical sets of IP addresses and user agents.

A client is an (IP address, user agent) pair, and a user's footprint is their set of clients.

This is an exact similarity join by prefix filtering (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). With each footprint sorted by ascending client frequency, two
similar footprints must share a client in their prefixes. A shared gateway sorts last and rarely
generates candidates, but still counts during verification. Users with only common clients must
share two prefix clients, and a hashed bitmap of each footprint prunes most pairs before verification.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.joins import lookup_join, tiled_join
from coursetrail.operators.running import total, with_running_aggregates
from coursetrail.storage.scratch import materialize

_COMMON_CLIENT_THRESHOLD = 32
_MAX_PAIRED_KEY_SET_SIZE = 32
_BITMAP_WORDS = 4


def find_similar_footprints(
    logs: DataFrame, threshold: float = 0.5, min_size: int = 4
) -> DataFrame:
    """Return all user pairs whose client sets have a Jaccard similarity of at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    clients = materialize(
        logs.where("user_id IS NOT NULL AND remote_ip <> '' AND user_agent <> ''")
        .select("user_id", "remote_ip", "user_agent")
        .distinct()
        .selectExpr(
            "user_id",
            "unhex(sha2(to_json(array(remote_ip, user_agent)), 256)) AS client",
        )
    )
    candidates = _find_candidate_pairs(
        clients, Fraction(threshold).limit_denominator(), min_size
    )
    return (
        tiled_join(
            materialize(candidates),
            clients.withColumnRenamed("user_id", "small"),
            ["small"],
        )
        .join(clients.withColumnRenamed("user_id", "large"), ["large", "client"])
        .groupBy("small", "large", "sizes")
        .count()
        .selectExpr(
            "least(small, large) AS user_a",
            "greatest(small, large) AS user_b",
            "count AS shared",
            "count / (sizes - count) AS similarity",
        )
        .where(col("similarity") >= threshold)
    )


def _find_candidate_pairs(
    clients: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the user pairs that pass the prefix, positional and bitmap filters.

    Similarity t requires an overlap of t / (1 + t) times the sum of the two set sizes, so both users
    need that many clients ``left`` from the shared one onward. Before the join, the other set's size
    is only known to be at least ``min_size`` and at least t times this set's size.
    """
    word_indices = range(_BITMAP_WORDS)
    bit_expr = "shiftleft(1L, hash(client) & 63)"
    word_expr = f"pmod(xxhash64(client), {_BITMAP_WORDS})"
    bitmap_expr = ", ".join(
        f"bit_or(if({word_expr} = {i}, {bit_expr}, 0))" for i in word_indices
    )
    user_stats = clients.groupBy("user_id").agg(
        *named_exprs(size="count(*)", bitmap=f"array({bitmap_expr})")
    )
    user_stats = user_stats.where(f"size >= {min_size}")
    client_counts = (
        clients.groupBy("client")
        .agg(*named_exprs(holders="count(*)"))
        .where("holders > 1")
    )
    ranked = with_running_aggregates(
        lookup_join(
            lookup_join(clients, user_stats, ["user_id"]), client_counts, ["client"]
        ),
        ["user_id"],
        ["holders", "client"],
        after={"later": total("1")},
        chunk=expr("holders * 256 + int(conv(hex(substr(client, 1, 1)), 16, 10))"),
    )
    num = threshold.numerator
    denom = threshold.denominator
    prefix_keys = _build_prefix_keys(
        ranked.withColumn("left", col("later") + 1), threshold, min_size
    )
    small, large = (
        prefix_keys.select(
            "client", "second", struct("user_id", "size", "left", "bitmap").alias(side)
        )
        for side in "ab"
    )
    small = small.where(f"a.left * {num + denom} >= 2 * a.size * {num}")
    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in word_indices
    )
    return (
        tiled_join(small, large, ["client", "second"])
        .where("(a.size, a.user_id) < (b.size, b.user_id)")
        .selectExpr("*", "a.size + b.size AS sizes")
        .where(f"least(a.left, b.left) * {num + denom} >= sizes * {num}")
        .where(f"({hamming_distance}) * {num + denom} <= sizes * {denom - num}")
        .selectExpr("a.user_id AS small", "b.user_id AS large", "sizes")
        .distinct()
    )


def _build_prefix_keys(
    ranked: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Build join keys from each client that could be the first one shared with a similar user.

    A common client is paired with each possible ``second`` shared client. This applies to pairs whose
    smaller footprint is within ``_MAX_PAIRED_KEY_SET_SIZE``, which bounds the keys per user.
    """
    num = threshold.numerator
    denom = threshold.denominator

    def min_overlap_condition(overlap: str) -> str:
        return f"""{overlap} * {denom} >= size * {num}
                   AND {overlap} * {num + denom} >= (size + {min_size}) * {num}"""

    extended_prefix = materialize(ranked.where(min_overlap_condition("(left + 1)")))
    prefix = extended_prefix.where(min_overlap_condition("left"))
    is_common = f"holders > {_COMMON_CLIENT_THRESHOLD}"
    must_share_two = 2 * min_size * num > num + denom
    max_paired_size = _MAX_PAIRED_KEY_SET_SIZE if must_share_two else 0
    second_clients = extended_prefix.where(
        f"size * {num} <= {max_paired_size * denom}"
    ).selectExpr("user_id", "client AS second", "left AS second_left")
    paired_keys = (
        prefix.where(is_common)
        .join(second_clients, "user_id")
        .where("second_left < left")
    )
    single_keys = prefix.where(
        f"NOT {is_common} OR size > {max_paired_size}"
    ).withColumn("second", lit(b""))
    return single_keys.unionByName(paired_keys.drop("second_left"))
