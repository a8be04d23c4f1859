"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are summed per source, and each source's target determines its sampling rate. A document
is emitted ``floor(rate)`` times, and once more with probability equal to the rate's fractional
part. Sampling uses a hash of the document, so it is deterministic across reruns, retries and
partitionings.

A null source is treated as a regular source. A null or blank text has size 0, and a source with no
words is excluded. Duplicate rows are counted and sampled separately, but get the same outcome.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    least,
    lit,
    regexp_count,
    row_number,
    spark_partition_id,
    try_divide,
    when,
)

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.joins import broadcast_if_small, lookup_join, union_all
from coursetrail.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

_SOURCE_EXPR = "string(source) AS source"
_DOC_HASH_EXPR = "xxhash64(doc_id, text) AS identity"
_SOURCE_ROW_BYTES = 64


@dataclass(frozen=True)
class MixOptions:
    """Output size, upsampling limit and seeding for a mix."""

    share: float = 1.0
    """Size of the mix, as a multiple of the total input size."""
    max_repeats: float = 3.0
    """Cap on each target, as a multiple of its source's size. The excess goes to other sources."""
    seed: int = 0
    attempts: int = 32
    """Number of seeds to try; each source uses the one whose sample is closest to its target. This
    matters for sources with few documents. With 1, all documents are sampled independently."""


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    sort_order = asc_nulls_last("source")
    sources_df = (
        docs_df.selectExpr(_SOURCE_EXPR).distinct().repartitionByRange(sort_order)
    )
    partitioned_df = materialize(sources_df.withColumn("part", spark_partition_id()))
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("before"))
    )
    index_in_partition = (
        row_number().over(Window.partitionBy("part").orderBy(sort_order)) - 1
    )
    weight_index = (col("before") + index_in_partition) % len(weights)
    weight = lit([float(value) for value in weights])[weight_index.cast("int")]
    return lookup_join(partitioned_df, offsets_df, ["part"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs_df: DataFrame, weights_df: DataFrame, options: MixOptions = MixOptions()
) -> DataFrame:
    """Return one row per document with its ``size``, ``copies`` in the mix and words ``taken``.

    Each row also has its source's ``source_size``, ``target`` in words and ``rate``. ``weights_df``
    has columns ``source, weight``; multiple weights for a source are summed. A source with a
    missing, null or negative weight gets no copies. Texts are counted in full, without truncation.
    """
    doc_sizes_df = _compute_doc_sizes(docs_df)
    return _with_copy_counts(
        doc_sizes_df, _compute_sampling_rates(doc_sizes_df, weights_df, options)
    ).selectExpr(
        *("doc_id", "size", "source_size", "target", "size * copies AS taken"),
        *("source", "rate", "copies"),
    )


def mix_sources(
    docs_df: DataFrame, weights_df: DataFrame, options: MixOptions = MixOptions()
) -> DataFrame:
    """Emit each row of ``docs_df``, unchanged, the number of times given by :func:`plan_mix`."""
    doc_sizes_df = _compute_doc_sizes(docs_df)
    rates_df = _compute_sampling_rates(doc_sizes_df, weights_df, options)
    drop_materialized(doc_sizes_df)
    copy_counts_df = _with_copy_counts(
        docs_df.selectExpr("struct(*) AS doc", _SOURCE_EXPR, _DOC_HASH_EXPR), rates_df
    )
    return copy_counts_df.selectExpr("doc", "explode(array_repeat(0, copies))").select(
        "doc.*"
    )


def _compute_doc_sizes(docs_df: DataFrame) -> DataFrame:
    size = word_count(col("text")).alias("size")
    return materialize(
        docs_df.select("doc_id", expr(_SOURCE_EXPR), size, expr(_DOC_HASH_EXPR))
    )


def _compute_sampling_rates(
    doc_sizes_df: DataFrame, weights_df: DataFrame, options: MixOptions
) -> DataFrame:
    """Return the rows of :func:`_compute_source_targets`, each with its best sampling ``seed``."""
    targets_df = _compute_source_targets(doc_sizes_df, weights_df, options)
    seed_error_exprs = (
        f"struct(abs(sum(size * {_copy_count_sql(f'{seed}L')}) - target) AS miss, {seed}L AS seed)"
        for seed in range(
            options.seed * options.attempts, (options.seed + 1) * options.attempts
        )
    )
    return _materialize_source_lookup(
        doc_sizes_df.join(targets_df, expr("source <=> rated"))
        .groupBy(targets_df.columns)
        .agg(*named_exprs(seed=f"array_min(array({', '.join(seed_error_exprs)})).seed"))
    )


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights_df: DataFrame, options: MixOptions
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` for each source, keyed by ``rated``."""
    sources_df = _materialize_source_lookup(
        union_all(
            [doc_sizes_df, weights_df.selectExpr("source", "double(weight) AS weight")]
        )
        .groupBy(*named_exprs(rated="source"))
        .agg(
            *named_exprs(
                source_size="ifnull(sum(size), 0)", weight="greatest(sum(weight), 0D)"
            )
        )
    )
    max_target = col("source_size") * float(options.max_repeats)
    target = least(
        max_target,
        col("weight") * _solve_words_per_weight(sources_df, max_target, options.share),
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources_df.select(
        "rated", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_words_per_weight(
    sources_df: DataFrame, max_target: Column, size_ratio: float
) -> float:
    """Solve for words per unit weight by water-filling, so uncapped sources absorb the excess."""
    words_per_weight = 0.0
    while True:
        is_capped = max_target <= col("weight") * words_per_weight
        remaining_words, uncapped_weight = sources_df.agg(
            F.sum("source_size") * float(size_ratio)
            - F.sum(when(is_capped, max_target).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def _materialize_source_lookup(sources_df: DataFrame) -> DataFrame:
    size_sql = f"ifnull(sum({_SOURCE_ROW_BYTES} + ifnull(octet_length(rated), 0)), 0)"
    lookup_df, metrics = materialize_with_metrics(sources_df, size=size_sql)
    return broadcast_if_small(lookup_df, metrics["size"])


def _with_copy_counts(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    joined_df = df.join(rates_df, expr("source <=> rated"))
    return joined_df.withColumn("copies", expr(_copy_count_sql("seed")))


def _copy_count_sql(seed_sql: str) -> str:
    uniform_sql = f"shiftrightunsigned(xxhash64({seed_sql}, identity), 11) / {2**53}D"
    return f"int(floor(rate) + if({uniform_sql} < rate - floor(rate), 1, 0))"
