"""Helpers for inspecting physical plans."""

import contextlib
import io

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final adaptive plan after ``collect``."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that captures the plan of each Parquet write for the rest of the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def count_plan_nodes(plans: list[str], operator: str, *columns: str) -> int:
    """Count the ``operator`` nodes in ``plans`` that reference all the given columns."""
    nodes = (
        node
        for plan in plans
        for node in plan.split("\n\n")
        if f") {operator}\n" in node
    )
    return sum(all(f"{column}#" in node for column in columns) for node in nodes)


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle."""
    df.collect()
    row_counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += (node.children().apply(n) for n in range(node.children().size()))
    return row_counts
