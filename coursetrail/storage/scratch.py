"""Intermediate results stored in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics. Each application writes under ``coursetrail-<application id>``.
Tables that back a returned DataFrame remain until the directory's retention policy expires them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from coursetrail.functions.columns import named_exprs
from coursetrail.storage import files

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_block", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_folder(spark)}/coursetrail-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        scoped_paths.append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *named_exprs(**agg_exprs)))
    return materialized_df, observation.get


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, n=f"count_if({condition})"
    )
    return materialized_df, metrics["n"]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless it is already a result of :func:`materialize`."""
    return rows if rows in _materialized_paths else materialize(rows)


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`.

    Call this only once nothing will read them again. Other DataFrames are ignored.
    """
    for df in tables:
        if (path := _materialized_paths.pop(df, None)) is not None:
            files.remove(df.sparkSession, path)


@contextmanager
def discarding_intermediates(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables that :func:`materialize` wrote within this scope.

    Yields a function that excludes a table from cleanup and transfers it to the parent scope, if
    any. A DataFrame created in this scope is valid after exit only if all tables it reads remain.
    """
    scoped_paths: list[str] = []
    parent_paths = _scoped_scratch_paths.get()

    def retain(df: DataFrame) -> DataFrame:
        scoped_paths.remove(_materialized_paths[df])
        if parent_paths is not None:
            parent_paths.append(_materialized_paths[df])
        return df

    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield retain
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            files.remove(spark, path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _create_local_scratch_dir()


@cache
def _create_local_scratch_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="coursetrail-")).as_uri()
