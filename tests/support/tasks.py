"""Helpers for inspecting Spark jobs and the code serialized to executors."""

import io
import pickle
import uuid
from collections.abc import Callable

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame


class IsolatedUnpickler(pickle.Unpickler):
    """Unpickler that simulates an executor without this library installed."""

    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "coursetrail"
        ), f"{module}.{name} doesn't travel with the job"
        return super().find_class(module, name)


def require_self_contained_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch ``mapInArrow`` for this test to fail if task code needs the library on executors."""
    original_map_in_arrow = DataFrame.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        IsolatedUnpickler(io.BytesIO(cloudpickle.dumps(func))).load()
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", checked_map_in_arrow)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
