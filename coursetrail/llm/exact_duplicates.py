"""Exact deduplication by Grace hashing.

Records are partitioned into buckets by a hash of their content, and each bucket is loaded into a
bounded open-addressing hash table that compares full contents. Records that overflow the table go
to a spill table in the shared folder, which is repartitioned with a different hash until every
bucket fits. Each input task first combines its duplicates map-side, so even a heavily duplicated
text reaches its bucket as a few pre-aggregated records.
"""

import hashlib
import logging
import math
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, filterfalse, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    min_by,
    pmod,
    to_json,
    when,
    xxhash64,
)

from coursetrail.functions.columns import named_exprs
from coursetrail.llm.arrays import SLICE_BYTES, split_batches
from coursetrail.llm.frames import (
    grouped_by,
    select_id_and_text,
    with_shuffle_cleanup,
    get_shuffle_partitions,
    with_sized_shuffle_partitions,
    with_small_arrow_batches,
)
from coursetrail.operators.joins import broadcast_if_small, union_all
from coursetrail.storage.scratch import drop_materialized, materialize_with_metrics

logger = logging.getLogger(__name__)

Record = tuple[bytes, int | None, int]
"""A partial aggregate: the content, the largest id seen for it, and its row count."""

TABLE_BYTES = 32 << 20

_RECORD_SCHEMA = "content binary, keep_id bigint, group_size bigint"
_ENTRY_BYTES = 160
_RECORD_BYTES_SQL = f"octet_length(content) + {_ENTRY_BYTES}L"
_GROUP_BYTES = 96
_TARGET_LOAD_FACTOR = 0.7
_BUCKETS_PER_TASK = 8


class ContentHashTable:
    """An open-addressing hash table with linear probing that merges records of equal content."""

    def __init__(self, capacity_bytes: int) -> None:
        self.records: list[Record] = []
        self._room = capacity_bytes
        self._slots = array("i", [-1]) * (2 * (capacity_bytes // _ENTRY_BYTES + 1))

    def add(self, record: Record) -> bool:
        """Merge or insert a record. Return False if it is new and the table is full.

        The last record inserted may exceed the remaining capacity by any amount.
        """
        content, keep_id, group_size = record
        slot = xxhash.xxh3_64_intdigest(content) % len(self._slots)
        while (record_index := self._slots[slot]) >= 0:
            existing_content, existing_id, existing_group_size = self.records[
                record_index
            ]
            if existing_content == content:
                max_id = max(
                    (i for i in (existing_id, keep_id) if i is not None), default=None
                )
                self.records[record_index] = (
                    existing_content,
                    max_id,
                    existing_group_size + group_size,
                )
                return True
            slot = (slot + 1) % len(self._slots)
        if self._room <= 0:
            return False
        self._slots[slot] = len(self.records)
        self.records.append(record)
        self._room -= len(content) + _ENTRY_BYTES
        return True


def mark_exact_duplicates(
    docs_df: DataFrame, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among identical texts, the row with the largest ``doc_id`` is kept. A null text is treated as
    empty, and a null id ranks below all others. Every row counts towards ``group_size``, and rows
    with the same id and text as the kept row are all marked as kept. ``table_bytes`` bounds each
    task's hash table and has no effect on the result. Long texts are compared in full.
    """
    digests_df, groups_df = _compute_digests_and_groups(docs_df, table_bytes)
    keep_id = when(isnull("group_size"), col("doc_id")).otherwise(col("keep_id"))
    return digests_df.join(groups_df, "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Deduplicate by text, returning the rows that :func:`mark_exact_duplicates` keeps, unchanged.

    If several kept rows share both an id and a text, only one is returned.
    """
    digests_df, groups_df = _compute_digests_and_groups(docs_df, table_bytes)
    drop_materialized(digests_df)
    digest_sql = "unhex(sha2(ifnull(string(text), ''), 256))"
    keyed_df = docs_df.select(*named_exprs(doc="struct(*)", digest=digest_sql))
    kept_df = keyed_df.join(groups_df, "digest").where("bigint(doc.doc_id) <=> keep_id")
    deduplicated_df = kept_df.groupBy("digest").agg(
        min_by("doc", to_json("doc")).alias("doc")
    )
    return (
        keyed_df.join(groups_df, "digest", "left_anti")
        .unionByName(deduplicated_df)
        .select("doc.*")
    )


def _compute_digests_and_groups(
    docs_df: DataFrame, table_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return materialized ``doc_id, digest`` rows and the result of :func:`_find_duplicate_groups`."""
    if table_bytes < 1:
        raise ValueError("table_bytes must be positive")
    records_df = select_id_and_text(docs_df).selectExpr(
        "binary(text) AS content", "doc_id AS keep_id", "1L AS group_size"
    )
    digests_df, metrics = materialize_with_metrics(
        records_df.select(
            *named_exprs(
                doc_id="keep_id",
                digest="unhex(sha2(content, 256))",
                size=_RECORD_BYTES_SQL,
            )
        ),
        size="ifnull(sum(size), 0)",
    )
    merged_df = records_df.mapInArrow(
        partial(_merge_locally, table_bytes), _RECORD_SCHEMA
    )
    spark = docs_df.sparkSession
    size = metrics["size"]
    with with_shuffle_cleanup(spark), with_small_arrow_batches(spark):
        with with_sized_shuffle_partitions(spark, size):
            return digests_df, _find_duplicate_groups(merged_df, size, table_bytes)


def _find_duplicate_groups(
    records_df: DataFrame, size: int, table_bytes: int
) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each duplicate group, keyed by content ``digest``."""
    num_partitions = get_shuffle_partitions(records_df)
    level_dfs = []
    num_groups = 0
    for level in count():
        num_buckets = max(
            num_partitions * _BUCKETS_PER_TASK,
            math.ceil(size / (table_bytes * _TARGET_LOAD_FACTOR)),
        )
        bucket = pmod(xxhash64(lit(level), "content"), num_buckets)
        bucketed_df = grouped_by(records_df.withColumn("bucket", bucket), "bucket")
        result_df, metrics = materialize_with_metrics(
            bucketed_df.mapInArrow(
                partial(_resolve_groups, table_bytes),
                f"{_RECORD_SCHEMA}, spilled boolean",
            ),
            size=f"sum(if(spilled, {_RECORD_BYTES_SQL}, 0))",
            groups="count_if(NOT spilled)",
        )
        level_dfs.append(result_df.where("NOT spilled"))
        size = metrics["size"]
        num_groups = num_groups + metrics["groups"]
        if not size:
            break
        logger.info("Exact duplicates: %d bytes spilled at level %d", size, level)
        records_df = result_df.where("spilled").drop("spilled")
    groups_df = union_all(level_dfs).selectExpr(
        "content AS digest", "keep_id", "group_size"
    )
    return broadcast_if_small(groups_df, num_groups * _GROUP_BYTES)


def _merge_locally(
    table_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_to_record_batch, _merge_records(_rows(batches), table_bytes))


def _resolve_groups(
    table_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spilled records with their full content, and resolved groups with a digest instead."""
    for _, bucket_rows in groupby(_rows(batches), itemgetter(3)):
        table = ContentHashTable(table_bytes)
        overflow = filterfalse(table.add, (row[:3] for row in bucket_rows))
        for records in _merge_records(overflow, min(table_bytes, SLICE_BYTES)):
            yield _to_record_batch(records, spilled=True)
        groups = [
            (hashlib.sha256(content).digest(), keep_id, group_size)
            for content, keep_id, group_size in table.records
            if group_size > 1
        ]
        yield _to_record_batch(groups, spilled=False)


def _merge_records(
    records: Iterable[Record], table_bytes: int
) -> Iterator[list[Record]]:
    """Merge records in a bounded hash table, flushing it on overflow and at the end of the input."""
    table = ContentHashTable(table_bytes)
    for record in records:
        if not table.add(record):
            yield table.records
            table = ContentHashTable(table_bytes)
            table.add(record)
    yield table.records


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_batches(batches, "content"):
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batch(records: list[Record], **flags: bool) -> pa.RecordBatch:
    column_types = {
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
    columns = {
        name: pa.array([record[index] for record in records], data_type)
        for index, (name, data_type) in enumerate(column_types.items())
    }
    flag_columns = {
        name: pa.repeat(value, len(records)) for name, value in flags.items()
    }
    return pa.record_batch(columns | flag_columns)
