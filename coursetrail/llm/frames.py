"""DataFrame helpers shared by the corpus operators."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from coursetrail.functions.columns import ColumnOrName
from coursetrail.operators.joins import broadcast_if_small
from coursetrail.session import overriding

TASK_BYTES = 64 << 20

_ID_ROW_BYTES = 32
_ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "ifnull(string(text), '') AS text"
    )


def broadcast_ids_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of a few integer columns if ``num_rows`` is small enough."""
    return broadcast_if_small(df, num_rows * _ID_ROW_BYTES)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF))


def with_sized_shuffle_partitions(
    spark: SparkSession, total_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to target about ``TASK_BYTES`` per partition.

    AQE coalesces small partitions, but doesn't split uniformly oversized ones. The count never
    drops below the session's setting, which is restored on exit.
    """
    required_partitions = math.ceil(total_bytes / TASK_BYTES)
    return overriding(
        spark,
        _SHUFFLE_PARTITIONS_CONF,
        max(required_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))),
    )


def grouped_by(df: DataFrame, key: str, *sort_keys: ColumnOrName) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, so tasks can stream over many small groups.

    The partition count is fixed because AQE sizes partitions by bytes rather than compute cost.
    """
    return df.repartition(get_shuffle_partitions(df), key).sortWithinPartitions(
        key, *sort_keys
    )


def limit_arrow_batches(
    spark: SparkSession, max_bytes: int = _ARROW_BATCH_BYTES
) -> None:
    """Cap Arrow batches sent to Python workers at about ``max_bytes`` for the rest of the session.

    By default a batch of texts may reach 64 MB, and each task holds several copies off-heap. The
    setting is read at execution time, so it has to stay set on the session.
    """
    if not 0 < spark._jconf.arrowMaxBytesPerBatch() <= max_bytes:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, max_bytes)


def with_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Like :func:`limit_arrow_batches`, but only for DataFrames materialized inside the block."""
    return overriding(spark, _ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def with_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete each job's shuffle files as soon as the job ends.

    They would otherwise remain until garbage collection, so an operator that materializes several
    steps in sequence would use disk space for all of them at once. The setting is restored on exit.
    """
    return overriding(spark, _SHUFFLE_CLEANUP_CONF, "true")
