"""Inverted-index similarity join on MinHash signatures, with prefix filtering.

Each document is indexed under every (coordinate, value) pair of its signature. Two documents that
collide ``t`` times must share a posting list that is not among the ``t - 1`` longest of either, so
only that prefix of a document's lists is merged. The long lists are skipped, and a candidate's
collisions in them are counted from its signature (Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches", 2008).
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coursetrail.functions.columns import named_exprs
from coursetrail.llm.arrays import find_run_starts, sum_segments, rebatch_by_key
from coursetrail.llm.frames import broadcast_ids_if_small, grouped_by
from coursetrail.llm.hashing import mix64
from coursetrail.llm.minhash import MinHashConfig, count_sketch_mismatches
from coursetrail.storage.scratch import (
    drop_materialized,
    discarding_intermediates,
    materialize,
    materialize_with_count,
)

_POSTINGS_PER_BATCH = 1 << 15


def find_candidate_nodes(
    signatures: DataFrame, config: MinHashConfig, hot_list_threshold: int
) -> DataFrame:
    """Return each candidate ``node``, its posting ``lists`` and the minimum node across them."""
    sketches = signatures.select("node", "sketch")
    with discarding_intermediates(signatures.sparkSession) as retain:
        prefix_lists = _select_prefix_lists(signatures, config.min_matches)
        prefixes = retain(materialize(prefix_lists.join(sketches, "node")))
    postings = prefixes.selectExpr("explode(lists) AS list", "node", "sketch")
    list_stats = postings.groupBy("list").agg(
        *named_exprs(n="count(*)", leader="min(node)")
    )
    hot_lists, n_hot_lists = materialize_with_count(
        list_stats.where(col("n") > hot_list_threshold)
    )
    hot_lists = broadcast_ids_if_small(hot_lists, n_hot_lists)
    merged = grouped_by(
        postings.join(hot_lists, "list", "left_anti"), "list"
    ).mapInArrow(
        partial(_merge_posting_lists, config), "list bigint, node bigint, leader bigint"
    )
    candidates = materialize(
        merged.union(postings.join(hot_lists, "list").select(merged.columns))
        .groupBy("node")
        .agg(
            *named_exprs(
                lists="collect_set(list)", leader="min(leader)", centrality="count(*)"
            )
        )
    )
    drop_materialized(prefixes)
    return candidates


def _select_prefix_lists(signatures: DataFrame, min_matches: int) -> DataFrame:
    """Return the shortest shared ``lists`` of each ``node`` with ``min_matches`` or more collisions."""
    postings = signatures.selectExpr("node", "explode(signature) AS list")
    list_sizes = materialize(postings.groupBy("list").count().where("count > 1"))
    agg_exprs = named_exprs(
        shared="sort_array(collect_list((count, list)))", collisions="count(*)"
    )
    return (
        postings.join(list_sizes, "list")
        .repartition("node")
        .groupBy("node")
        .agg(*agg_exprs)
        .where(col("collisions") >= min_matches)
        .selectExpr(
            "node", f"slice(shared.list, 1, collisions - {min_matches - 1}) AS lists"
        )
    )


def _merge_posting_lists(
    config: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep postings whose sketch is within the mismatch limit of another in the same list.

    Each filtered list is re-keyed by a hash of its remaining members, which deduplicates lists that
    contain the same documents.
    """
    max_mismatches = config.coordinates - config.min_matches
    for batch in rebatch_by_key(batches, "list", _POSTINGS_PER_BATCH):
        sketches = (
            batch["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
        )
        offsets = np.append(find_run_starts(batch["list"].to_numpy()), len(batch))
        lengths = np.diff(offsets)
        list_length = np.repeat(lengths, lengths)
        list_end = np.repeat(offsets[1:], lengths)
        has_match = np.zeros(len(batch), bool)
        pending = np.flatnonzero(list_length > 1)
        for shift in count(1):
            if not len(pending):
                break
            peers = pending + shift
            peers -= list_length[pending] * (peers >= list_end[pending])
            is_match = (
                count_sketch_mismatches(
                    sketches.take(pending, 0), sketches.take(peers, 0)
                )
                <= max_mismatches
            )
            has_match[pending[is_match]] = True
            pending = pending[~is_match & (list_length[pending] > shift + 1)]
        nodes = batch["node"].to_numpy()
        list_ids = sum_segments(mix64(nodes) * has_match, offsets).view(np.int64)
        leaders = np.minimum.reduceat(
            np.where(has_match, nodes, nodes.max()), offsets[:-1]
        )
        merged = {
            "list": list_ids.repeat(lengths),
            "node": nodes,
            "leader": leaders.repeat(lengths),
        }
        yield pa.record_batch(merged).filter(has_match)
