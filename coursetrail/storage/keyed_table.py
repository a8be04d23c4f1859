"""A Parquet table with one row per key and atomic upserts and deletes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, desc

from coursetrail.operators.joins import union_all
from coursetrail.operators.ranking import first_per_key
from coursetrail.storage import files, versions
from coursetrail.storage.layout import create_empty_df
from coursetrail.storage.scratch import drop_materialized, materialize_with_count


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: merges write only changed rows, and reads take the latest row per key.

    After ``max_changes`` merges the table is compacted into a full snapshot, which bounds the
    number of versions a read has to combine. Files are sorted by ``cluster_by`` so that filters on
    those columns benefit from data skipping.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    cluster_by: Sequence[str] = ()
    max_changes: int = 32

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if the table has never been written."""
        return versions.get_latest_version_number(self.spark, self.path)

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        as_of: int | None = None,
    ) -> DataFrame:
        """Read the table at its latest version, or ``as_of`` an earlier one.

        ``prefilter`` is applied before deduplicating across versions, so that only the required
        keys are shuffled. It must keep either all versions of a key or none.
        """
        live_versions = self._live_versions(as_of)
        if not live_versions:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, _version bigint, _deleted boolean"
        )
        stored_df = reader.parquet(*(version.path for version in live_versions))
        if prefilter:
            stored_df = prefilter(stored_df).select(*stored_df.columns)
        return (
            self._newest(stored_df)
            if len(live_versions) > 1
            else _drop_tombstones(stored_df)
        )

    def read_matching(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Read the rows that match ``keys_df`` on the given key columns."""
        return self.read(
            lambda stored_df: stored_df.join(keys_df, list(on), "left_semi")
        )

    def merge(
        self,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply upserts and deletes atomically.

        Each key may appear at most once across both inputs. Passing ``version`` makes the merge
        idempotent: it is a no-op if the table has already reached that version. An empty merge
        does not create a version.
        """
        live_versions = self._live_versions()
        current_version = live_versions[0].number if live_versions else 0
        new_version = current_version + 1 if version is None else version
        if new_version <= current_version:
            return
        empty_df = create_empty_df(self.spark, self.schema)
        df = _add_version_columns(
            empty_df if upserts is None else upserts.to(empty_df.schema), new_version
        )
        if deletes is not None:
            df = union_all(
                [
                    df,
                    _add_version_columns(
                        deletes.select(*self.keys), new_version, deleted=True
                    ),
                ]
            )
        if len(live_versions) <= self.max_changes:
            self._write(
                df,
                new_version,
                versions.CHANGES if live_versions else versions.FULL,
                optional=True,
            )
            return
        changes_df, change_count = materialize_with_count(df)
        if change_count:
            self._write(
                _add_version_columns(self._in_full(changes_df), new_version),
                new_version,
                versions.FULL,
            )
        drop_materialized(changes_df)

    def _write(
        self, df: DataFrame, version: int, content_type: str, optional: bool = False
    ) -> None:
        """Write and commit a version. If ``optional``, discard it when it has no rows."""
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.cluster_by)
        path = versions.new_staging_path(self.path, version, content_type)
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(path)
        if optional and not observation.get["rows"]:
            files.remove(self.spark, path)
        else:
            versions.publish(self.spark, path)

    def _in_full(self, changes_df: DataFrame) -> DataFrame:
        snapshot_df = self._newest(
            union_all([changes_df, _add_version_columns(self.read(), 0)])
        )
        return (
            snapshot_df.repartitionByRange(*self.cluster_by)
            if self.cluster_by
            else snapshot_df
        )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return _drop_tombstones(
            first_per_key(versioned_df, self.keys, [desc("_version")])
        )

    def _live_versions(self, as_of: int | None = None) -> list[versions.Version]:
        """Return versions newest first, back to and including the latest full snapshot."""
        live_versions = []
        for version in versions.iter_versions_desc(self.spark, self.path):
            if as_of is None or version.number <= as_of:
                live_versions.append(version)
                if version.content == versions.FULL:
                    break
        return live_versions


def _add_version_columns(
    df: DataFrame, version: int, deleted: bool = False
) -> DataFrame:
    return df.selectExpr("*", f"{version}L AS _version", f"{deleted} AS _deleted")


def _drop_tombstones(versioned_df: DataFrame) -> DataFrame:
    return versioned_df.where("NOT _deleted").drop("_version", "_deleted")
