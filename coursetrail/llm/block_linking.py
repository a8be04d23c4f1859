"""Link similar documents in posting lists without expanding each list into pairs.

Documents that share posting lists are grouped into blocks of bounded size. A task finds a block's
*cells* (local connected components), comparing each document only with unvisited ones. When a list
spans blocks, a representative of its largest cell probes the other blocks, which merges a large
cluster of near-duplicates. All documents still outside the list's largest component then probe too,
so no link between components is missed. When that would take many probes, as with templated texts,
documents with too many unique shingles to match any other are pruned first.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc
from pyspark.sql.pandas.types import from_arrow_schema

from coursetrail.functions.columns import named_exprs
from coursetrail.llm.arrays import (
    SLICE_BYTES,
    find_run_starts,
    split_batches,
    rebatch_by_key,
)
from coursetrail.llm.frames import broadcast_ids_if_small, grouped_by
from coursetrail.llm.minhash import SimilarityComparator, MinHashConfig
from coursetrail.operators.graphs import connected_components
from coursetrail.operators.joins import lookup_join, union_all
from coursetrail.operators.ranking import first_per_key
from coursetrail.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)

# A cell's ID is the doc_id of its first document. Only that row has ``size`` and ``lists`` set.
_CELL_SCHEMA = pa.schema(
    dict.fromkeys(["node", "doc_id", "n_shingles", "block", "cell", "size"], pa.int64())
    | {"lists": pa.list_(pa.int64())}
)
_CELL_KEYS = ["block", "cell"]
_EVIDENCE_ROW_BYTES = 1024
_MAX_CHEAP_PROBES_PER_DOCUMENT = 2


def assign_blocks(
    members: DataFrame, distinct_docs: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Attach each member's signature and text, and hash it to one ``block`` of its leader."""
    enriched = members.join(distinct_docs, "node")
    join_keys = ["doc_id", "text_hash"]
    block_count_exprs = named_exprs(
        blocks=f"ceil(sum(n_bytes + {_EVIDENCE_ROW_BYTES}L) / {block_bytes})"
    )
    block_expr = "xxhash64(leader, pmod(xxhash64(node), blocks)) AS block"
    with_block_counts = lookup_join(
        enriched, enriched.groupBy("leader").agg(*block_count_exprs), ["leader"]
    )
    assigned, row_count = materialize_with_count(
        with_block_counts.selectExpr(
            "node",
            *join_keys,
            "n_shingles",
            "signature",
            "lists",
            "centrality",
            block_expr,
        )
    )
    text_keys = broadcast_ids_if_small(assigned.select(join_keys), row_count)
    evidence = materialize(
        assigned.join(
            texts.join(text_keys, join_keys, "left_semi").distinct(), join_keys
        )
    )
    drop_materialized(assigned)
    return evidence


def iter_verified_links(
    evidence: DataFrame, minhash: MinHashConfig
) -> Iterator[DataFrame]:
    """Yield materialized ``low, high`` links that preserve the connectivity of the lists' similar pairs."""
    blocks = grouped_by(evidence, "block", desc("centrality"), "node")
    cells = materialize(
        blocks.mapInArrow(
            partial(_build_cells, minhash), from_arrow_schema(_CELL_SCHEMA)
        )
    )
    yield _normalize_links(cells, "doc_id", "cell")

    all_postings = cells.selectExpr(
        "explode(lists) AS list", "node", "block", "cell", "size"
    )
    spanning_lists = (
        all_postings.groupBy("list")
        .agg(*named_exprs(spans="min(block) < max(block)"))
        .where("spans")
    )
    postings, posting_count = materialize_with_count(
        lookup_join(all_postings, spanning_lists, ["list"], "left_semi")
    )
    if not posting_count:
        return
    target_blocks = postings.selectExpr("list", "block AS stop").distinct()
    representatives = first_per_key(postings, ["list"], [desc("size"), "node"])
    probes = (
        lookup_join(target_blocks, representatives, ["list"])
        .where("stop <> block")
        .select("node", "stop")
    )
    links = _probe_blocks(
        probes.distinct(), cells.withColumn("component", cells.cell), evidence, minhash
    )
    components = connected_components(links).toDF("cell", "joined")
    yield _normalize_links(components, "cell", "joined")

    def with_component(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, components, ["cell"], "left")
        return joined.withColumn("component", coalesce("joined", "cell"))

    labelled = with_component(postings)
    component_sizes = labelled.groupBy("list", "component").agg(
        *named_exprs(total="sum(size)")
    )
    largest_components = first_per_key(
        component_sizes, ["list"], [desc("total"), "component"]
    )
    unmerged_cells = lookup_join(
        labelled, largest_components, ["list", "component"], "left_anti"
    )
    candidates = _prune_candidate_cells(
        materialize(unmerged_cells), postings, cells, evidence, minhash
    )
    cell_targets = (
        lookup_join(candidates, target_blocks, ["list"])
        .where("stop <> block")
        .select(*_CELL_KEYS, "stop")
    )
    probes = cells.join(cell_targets.distinct(), _CELL_KEYS).select("node", "stop")
    yield _probe_blocks(probes, with_component(cells), evidence, minhash)


def _prune_candidate_cells(
    candidates: DataFrame,
    postings: DataFrame,
    cells: DataFrame,
    evidence: DataFrame,
    minhash: MinHashConfig,
) -> DataFrame:
    """Drop cells that cannot gain another link from posting lists that are expensive to probe.

    A shingle unique to one document in those lists cannot be in any intersection. This gives an
    upper bound on the size of a similar set, and the list may contain no set that small.
    """
    candidate_counts = candidates.groupBy("list").agg(*named_exprs(guests="sum(size)"))
    expensive_lists, list_count = materialize_with_count(
        postings.groupBy("list")
        .agg(*named_exprs(total="sum(size)", stops="count(DISTINCT block) - 1"))
        .join(candidate_counts, "list")
        .where(f"guests * stops > {_MAX_CHEAP_PROBES_PER_DOCUMENT} * total")
    )
    if not list_count:
        return candidates
    expensive_postings = postings.join(expensive_lists, "list", "left_semi")
    members = cells.join(expensive_postings, _CELL_KEYS, "left_semi")
    unique_shingle_counts = (
        evidence.join(members, "node", "left_semi")
        .select("node", "text")
        .mapInArrow(
            partial(_count_shingle_documents, minhash),
            "shingle bigint, node bigint, n bigint",
        )
        .groupBy("shingle")
        .agg(*named_exprs(node="min(node)", holders="sum(n)"))
        .where("holders = 1")
        .groupBy("node")
        .count()
    )
    max_size_sum = f"(n_shingles - ifnull(count, 0)) * {100 + minhash.percent} DIV {minhash.percent}"
    bounds = materialize(
        members.join(unique_shingle_counts, "node", "left")
        .groupBy(_CELL_KEYS)
        .agg(
            *named_exprs(
                smallest="min(n_shingles)",
                largest_partner=f"max({max_size_sum} - n_shingles)",
            )
        )
    )
    min_sizes = (
        expensive_postings.join(bounds, _CELL_KEYS)
        .groupBy("list")
        .agg(*named_exprs(least="min(smallest)"))
    )
    with_bounds = lookup_join(
        candidates.join(bounds, _CELL_KEYS, "left"), min_sizes, ["list"], "left"
    )
    return with_bounds.where("least IS NULL OR least <= largest_partner")


def _count_shingle_documents(
    minhash: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = minhash.shingle_sets(batch["text"])
        distinct_shingles, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        nodes = batch["node"].to_numpy().repeat(np.diff(offsets))[first_indices]
        yield pa.record_batch(
            {"shingle": distinct_shingles.view(np.int64), "node": nodes, "n": counts}
        )


def _probe_blocks(
    probes: DataFrame, labels: DataFrame, evidence: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Compare each ``node`` with its target block (``stop``) and link the components that match."""
    probes, probe_count = materialize_with_count(probes)
    if not probe_count:
        return _normalize_links(probes, "node", "stop")
    docs = evidence.select("node", "block", "signature", "text")
    target_blocks = probes.selectExpr("stop AS block").distinct()
    target_docs = docs.join(
        broadcast_ids_if_small(target_blocks, probe_count), "block", "left_semi"
    )
    probe_docs = docs.join(broadcast_ids_if_small(probes, probe_count), "node")
    combined = (
        union_all([target_docs, probe_docs.withColumn("block", col("stop"))])
        .join(labels.select("node", "component"), "node")
        .selectExpr(
            "block", "stop IS NOT NULL AS is_guest", "component", "signature", "text"
        )
    )
    matches = grouped_by(combined, "block", "is_guest").mapInArrow(
        partial(_probe_block_batches, minhash), "guest bigint, host bigint"
    )
    return materialize(_normalize_links(matches, "guest", "host").distinct())


def _normalize_links(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = named_exprs(
        low=f"least({src_col}, {dst_col})", high=f"greatest({src_col}, {dst_col})"
    )
    return df.select(*endpoints).where("low < high")


def _build_cells(
    minhash: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "block", SLICE_BYTES, "text"):
        comparator = _build_comparison(minhash, batch)
        rows = batch.select(
            ["node", "doc_id", "n_shingles", "block", "lists"]
        ).to_pylist()
        for start, stop in pairwise(
            [*find_run_starts(batch["block"].to_numpy()), len(batch)]
        ):
            unvisited = np.arange(start, stop)
            while len(unvisited):
                cell, unvisited = [unvisited[0]], unvisited[1:]
                for member in cell:
                    if len(unvisited) and len(
                        matches := comparator.similar(member, unvisited)
                    ):
                        cell += matches.tolist()
                        unvisited = np.setdiff1d(unvisited, matches, assume_unique=True)
                root, list_ids = rows[cell[0]], set()
                for member in cell:
                    rows[member]["cell"] = root["doc_id"]
                    list_ids.update(rows[member].pop("lists"))
                root.update(size=len(cell), lists=list(list_ids))
        yield pa.RecordBatch.from_pylist(rows, _CELL_SCHEMA)


def _probe_block_batches(
    minhash: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's own documents, which sort first, and stream its probe rows against them."""
    target_batches: list[pa.RecordBatch] = []
    for batch in split_batches(batches, max_bytes=4 << 20):
        for start, stop in pairwise(
            [*find_run_starts(batch["block"].to_numpy()), len(batch)]
        ):
            if (
                target_batches
                and target_batches[0]["block"][0] != batch["block"][start]
            ):
                target_batches = []
            probe_start = stop - batch["is_guest"][start:stop].true_count
            if start < probe_start:
                target_batches.append(batch[start:probe_start])
            if probe_start < stop:
                yield _find_probe_matches(
                    minhash,
                    pa.concat_batches([*target_batches, batch[probe_start:stop]]),
                )


def _find_probe_matches(
    minhash: MinHashConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    comparator = _build_comparison(minhash, batch)
    components = batch["component"].to_numpy()
    target_components = components[: batch["is_guest"].false_count]
    adjacency = {}
    for probe in range(len(target_components), len(batch)):
        linked = adjacency.setdefault(components[probe], {components[probe]})
        unlinked_indices = np.flatnonzero(~np.isin(target_components, list(linked)))
        linked.update(target_components[comparator.similar(probe, unlinked_indices)])
    pairs = np.array(
        [(probe, target) for probe, linked in adjacency.items() for target in linked]
    )
    return pa.record_batch({"guest": pairs[:, 0], "host": pairs[:, 1]})


def _build_comparison(
    minhash: MinHashConfig, batch: pa.RecordBatch
) -> SimilarityComparator:
    signatures = batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
    return SimilarityComparator(minhash, batch["text"], signatures)
