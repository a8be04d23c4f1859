"""Near-duplicate detection with MinHash.

Documents with identical shingle sets are deduplicated to one representative. An inverted-index join
on signature coordinates then generates candidates (``posting_lists``). Pairs that meet the match
threshold are verified on their full shingle sets and merged into connected components
(``block_linking``). Within the job, each row is identified by a surrogate key, ``node``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by, to_json, xxhash64

from coursetrail.functions.columns import named_exprs
from coursetrail.llm.arrays import matrix_to_list_array, split_batches
from coursetrail.llm.block_linking import iter_verified_links, assign_blocks
from coursetrail.llm.frames import (
    broadcast_ids_if_small,
    select_id_and_text,
    with_shuffle_cleanup,
    with_small_arrow_batches,
)
from coursetrail.llm.minhash import MinHashConfig, hash_shingle_sets, compute_sketches
from coursetrail.llm.posting_lists import find_candidate_nodes
from coursetrail.operators.graphs import connected_components
from coursetrail.operators.joins import lookup_join, union_all
from coursetrail.storage.scratch import (
    drop_materialized,
    discarding_intermediates,
    materialize,
    materialize_with_count,
)

_SIGNATURE_SCHEMA = (
    "node bigint, doc_id bigint, text_hash bigint, n_bytes int, n_shingles bigint,"
    " digest array<bigint>, signature array<bigint>, sketch array<bigint>"
)


def find_near_duplicates(
    docs_df: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    max_posting_list_size: int = 1024,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a
    shingle forms a single shingle. The ``component_id`` is the minimum ``doc_id`` in a connected
    component of similar pairs, and that document is the one kept.

    A null or blank text has no shingles and is never matched. A row with a null id is never matched
    either; it is kept, with a null component. Rows that share an id count as one document, with the
    edges of all its texts. Long texts are compared in full. No task merges a posting list of more
    than ``max_posting_list_size`` documents, or compares a block much larger than ``block_bytes``;
    neither setting affects the result.
    """
    spark = docs_df.sparkSession
    texts_df = select_id_and_text(docs_df).withColumn("text_hash", xxhash64("text"))
    with (
        with_shuffle_cleanup(spark),
        with_small_arrow_batches(spark),
        discarding_intermediates(spark) as retain,
    ):
        nodes_df = texts_df.select(
            "*",
            *named_exprs(
                node="monotonically_increasing_id()", n_bytes="octet_length(text)"
            ),
        )
        signatures_df = materialize(
            nodes_df.mapInArrow(partial(_compute_signatures, config), _SIGNATURE_SCHEMA)
        )
        distinct_df, duplicate_edges_df = _deduplicate_shingle_sets(signatures_df)
        candidates_df = find_candidate_nodes(distinct_df, config, max_posting_list_size)
        blocks_df = assign_blocks(candidates_df, distinct_df, texts_df, block_bytes)
        edges_df = union_all(
            [duplicate_edges_df, *iter_verified_links(blocks_df, config)]
        )
        drop_materialized(candidates_df, blocks_df)
        components_df = connected_components(edges_df).toDF("doc_id", "component")
        clusters_df = (
            signatures_df.join(components_df, "doc_id", "left")
            .selectExpr(
                "doc_id", "n_shingles", "ifnull(component, doc_id) AS component_id"
            )
            .withColumn("kept", expr("doc_id <=> component_id"))
        )
        return retain(materialize(clusters_df))


def drop_near_duplicates(
    docs_df: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Filter ``docs_df`` to the rows that :func:`find_near_duplicates` marks as kept.

    Kept rows with the same id and text are deduplicated to a single row.
    """
    clusters_df = find_near_duplicates(docs_df, config)
    duplicate_ids_df, num_duplicate_ids = materialize_with_count(
        clusters_df.where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    drop_materialized(clusters_df)
    duplicate_ids_df = broadcast_ids_if_small(duplicate_ids_df, num_duplicate_ids)
    keyed_df = docs_df.selectExpr("doc_id", "text", "struct(*) AS doc")
    passthrough_df = keyed_df.join(duplicate_ids_df, "doc_id", "left_anti")
    shared_id_df = keyed_df.join(duplicate_ids_df.where("kept"), "doc_id", "left_semi")
    deduplicated_df = shared_id_df.groupBy("doc_id", "text").agg(
        min_by("doc", to_json("doc")).alias("doc")
    )
    return passthrough_df.unionByName(deduplicated_df).select("doc.*")


def _compute_signatures(
    config: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, max_bytes=1 << 19):
        shingles, offsets = config.shingle_sets(batch["text"])
        signatures = config.signatures(shingles, offsets)
        matrices = {
            "digest": hash_shingle_sets(shingles, offsets),
            "signature": signatures,
            "sketch": compute_sketches(signatures),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("node", "doc_id", "text_hash", "n_bytes")}
            | {"n_shingles": np.diff(offsets)}
            | {
                name: matrix_to_list_array(matrix.view(np.int64))
                for name, matrix in matrices.items()
            }
        )


def _deduplicate_shingle_sets(signatures_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct shingle set, and ``low, high`` edges to its duplicates."""
    valid_df = signatures_df.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives_df = valid_df.groupBy("digest").agg(
        *named_exprs(first="min((doc_id, node))", n="count(*)")
    )
    duplicates_df, num_duplicates = materialize_with_count(
        lookup_join(valid_df, representatives_df.where("n > 1"), ["digest"])
        .where("node <> first.node")
        .selectExpr("node", "first.doc_id AS low", "doc_id AS high")
    )
    distinct_df = valid_df.join(
        broadcast_ids_if_small(duplicates_df, num_duplicates), "node", "left_anti"
    )
    return distinct_df, duplicates_df.where("low < high").select("low", "high")
