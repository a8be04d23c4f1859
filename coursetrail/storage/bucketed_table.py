"""A Parquet table of immutable rows, bucketed by a hash of their key.

Each bucket is named after its keys' hash prefix and is split on a longer prefix when it exceeds its
row limit. Looking up or inserting a few keys therefore reads a bounded number of rows, regardless
of table size. New rows are compacted only with segments that are not much larger than the new data,
which keeps both the file count per bucket and write amplification low.
"""

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import groupby, product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coursetrail.operators.joins import broadcast_if_small, key_bytes_sql
from coursetrail.storage import files, versions
from coursetrail.storage.layout import create_empty_df
from coursetrail.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

_INDEX_FILE = "_buckets.json"
_ROOT, _DIGITS = "h", "0123456789abcdef"
_MERGE_RATIO = 4


class BucketSegment(NamedTuple):
    """A folder, relative to the table path, that contains a subset of one bucket's rows."""

    folder: str
    rows: int


@dataclass(frozen=True)
class BucketedTable:
    """A hash-bucketed table. Each insert creates a version that indexes every bucket's segments."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    bucket_rows: int = 250_000

    @property
    def version(self) -> int:
        """The latest version number, equal to the number of committed inserts."""
        return versions.get_latest_version_number(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows directly from the segment files."""
        return self._scan(
            segment
            for segments in _read_index(self.spark, self.path).values()
            for segment in segments
        )

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows whose key is in ``lookup_df``, scanning only the buckets of those keys.

        If the keys are small enough to broadcast, non-matching rows are dropped at the scan.
        """
        index = _read_index(self.spark, self.path)
        keys_df, metrics = materialize_with_metrics(
            lookup_df.select(self.key).distinct(),
            size=key_bytes_sql([self.key]),
            buckets=f"collect_set({self._bucket_sql(_get_split_buckets(index))})",
        )
        candidates_df = self._scan(
            segment
            for bucket in metrics["buckets"]
            for segment in index.get(bucket, ())
        )
        return candidates_df.join(
            broadcast_if_small(keys_df, metrics["size"]), self.key, "left_semi"
        )

    def add(self, df: DataFrame) -> None:
        """Insert rows atomically. Keys must be unique, non-null and not already in the table."""
        index = _read_index(self.spark, self.path)
        split_buckets = _get_split_buckets(index)
        segments_to_rewrite = []
        new_df = materialize(df.to(create_empty_df(self.spark, self.schema).schema))
        for bucket, row_count in _count_rows_per_bucket(
            self._in_buckets(new_df, split_buckets)
        ):
            segments = index.pop(bucket, [])
            load_factor = (
                row_count + sum(segment.rows for segment in segments)
            ) / self.bucket_rows
            for depth in range(math.ceil(math.log(load_factor, len(_DIGITS)))):
                split_buckets |= {
                    bucket + "".join(digits)
                    for digits in product(_DIGITS, repeat=depth)
                }
            while segments and (
                bucket in split_buckets or segments[-1].rows <= _MERGE_RATIO * row_count
            ):
                row_count += segments[-1].rows
                segments_to_rewrite.append(segments.pop())
            if segments:
                index[bucket] = segments
        if not new_df.isEmpty():
            self._publish(
                self._in_buckets(
                    new_df.union(self._scan(segments_to_rewrite)), split_buckets
                ),
                index,
            )
        drop_materialized(new_df)

    def _publish(self, df: DataFrame, index: dict[str, list[BucketSegment]]) -> None:
        staging_path = versions.new_staging_path(
            self.path, self.version + 1, versions.CHANGES
        )
        sorted_df = df.repartition("bucket").sortWithinPartitions("bucket", self.key)
        sorted_df.write.partitionBy("bucket").parquet(staging_path)
        for bucket, row_count in _count_rows_per_bucket(
            self.spark.read.schema("bucket string").parquet(staging_path)
        ):
            segment = BucketSegment(
                f"{staging_path.rpartition('/')[2]}/bucket={bucket}", row_count
            )
            index.setdefault(bucket, []).append(segment)
        files.write_text(self.spark, f"{staging_path}/{_INDEX_FILE}", json.dumps(index))
        versions.publish(self.spark, staging_path)

    def _scan(self, segments: Iterable[BucketSegment]) -> DataFrame:
        paths = [f"{self.path}/{segment.folder}" for segment in segments]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _in_buckets(self, df: DataFrame, split_buckets: set[str]) -> DataFrame:
        return df.selectExpr("*", f"{self._bucket_sql(split_buckets)} AS bucket")

    def _bucket_sql(self, split_buckets: set[str]) -> str:
        """Build the SQL for a key's bucket: the shortest hash prefix that has not been split."""
        hash_sql = f"'{_ROOT}' || md5(string({self.key}))"
        prefix_length_terms = ["1"]
        for length, buckets in groupby(sorted(split_buckets, key=len), len):
            prefix_length_terms.append(
                f"int(left({hash_sql}, {length}) IN ({', '.join(map(repr, buckets))}))"
            )
        return f"left({hash_sql}, {' + '.join(prefix_length_terms)})"


def list_superseded_segments(spark: SparkSession, path: str) -> list[str]:
    """List the segment folders whose rows have been rewritten, for a retention job to expire.

    Returns an empty list if ``path`` is not a bucketed table.
    """
    committed_versions = list(versions.iter_versions_desc(spark, path))
    if not committed_versions or not files.exists(
        spark, f"{committed_versions[0].path}/{_INDEX_FILE}"
    ):
        return []
    live_paths = {
        f"{path}/{segment.folder}"
        for segments in _read_index(spark, path).values()
        for segment in segments
    }
    all_paths = {
        f"{version.path}/{name}"
        for version in committed_versions
        for name in files.children(spark, version.path)
        if name.startswith("bucket=")
    }
    return sorted(all_paths - live_paths)


def _read_index(spark: SparkSession, path: str) -> dict[str, list[BucketSegment]]:
    """Return the segments of each non-empty bucket, oldest and largest first."""
    latest_version = next(versions.iter_versions_desc(spark, path), None)
    raw_index = (
        json.loads(files.read_text(spark, f"{latest_version.path}/{_INDEX_FILE}"))
        if latest_version
        else {}
    )
    return {
        bucket: [BucketSegment(*segment) for segment in segments]
        for bucket, segments in raw_index.items()
    }


def _get_split_buckets(index: Mapping[str, list[BucketSegment]]) -> set[str]:
    return {bucket[:length] for bucket in index for length in range(1, len(bucket))}


def _count_rows_per_bucket(df: DataFrame) -> list[tuple[str, int]]:
    return df.groupBy("bucket").count().collect()
