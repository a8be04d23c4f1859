"""Skew-resistant running aggregates that avoid sorting all of a key's rows in one task.

A window partitioned only by user sends a bot's entire history to a single task. Here each key is
split into chunks, such as hours. The window runs within each chunk, and the contribution of other
chunks is computed from one summary row per chunk and joined back. Row numbers, lag values, as-of
joins and range counts all follow this pattern.

The input is used twice. If it ends in ``distinct()``, both branches reuse that shuffle and the
source is scanned once; otherwise materialize it first if it is expensive. Keys and chunks must not
be null, and the chunk must be non-decreasing in the sort order.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    desc_nulls_first,
    flatten,
    greatest,
    lag,
    least,
    lit,
    row_number,
    zeroifnull,
)

from coursetrail.functions.columns import ColumnOrName, as_column, named_exprs
from coursetrail.functions.times import HOUR_US, floor_to
from coursetrail.operators.ranking import top_per_key


class RunningAggregate(NamedTuple):
    """A SQL expression, its aggregate function, and a function to combine two partial results."""

    value: str
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[ColumnOrName, ColumnOrName], Column]


def total(expr: str) -> RunningAggregate:
    """Define a running sum of an expression, which is 0 when there are no rows."""
    return RunningAggregate(
        expr, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(expr: str) -> RunningAggregate:
    """Define a running maximum of an expression, ignoring nulls."""
    return RunningAggregate(expr, F.max, greatest)


def lowest(expr: str) -> RunningAggregate:
    """Define a running minimum of an expression, ignoring nulls."""
    return RunningAggregate(expr, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Add columns that aggregate the key's rows strictly ``before`` or ``after`` each row.

    ``order_by`` sorts ascending with nulls last. The default chunk is the hour of its first column.
    """
    chunked = _with_chunk_key(
        df, floor_to(order_by[0], HOUR_US) if chunk is None else chunk
    )
    chunk_keys = [*keys, "_chunk"]
    chunk_aggs = []
    local_cols = {}
    carry_cols = []
    output_cols = {}
    for agg_specs, direction in ((before, asc_nulls_last), (after, desc_nulls_first)):
        if not agg_specs:
            continue
        cross_chunk_window = _preceding_window(keys, [direction("_chunk")])
        local_window = _preceding_window(
            chunk_keys, [direction(column) for column in order_by]
        )
        for name, spec in agg_specs.items():
            aggregate = spec.aggregate(F.expr(spec.value))
            chunk_aggs.append(aggregate.alias(name))
            local_cols[f"_near_{name}"] = aggregate.over(local_window)
            carry_cols.append(
                spec.aggregate(name).over(cross_chunk_window).alias(f"_far_{name}")
            )
            output_cols[name] = spec.combine(f"_near_{name}", f"_far_{name}")
    # Without the count, the optimizer would drop an upstream distinct from this branch only,
    # preventing shuffle reuse.
    chunk_summaries = (
        chunked.groupBy(*chunk_keys)
        .agg(*chunk_aggs, *named_exprs(_rows="count(*)"))
        .where("_rows > 0")
    )
    carry = chunk_summaries.select(*chunk_keys, *carry_cols)
    joined = chunked.withColumns(local_cols).join(carry, chunk_keys)
    return joined.withColumns(output_cols).select(*df.columns, *output_cols)


def with_lag_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Add per-key lags of the non-null ``value_col``, one per output column, starting at lag 1."""
    chunked = _with_chunk_key(df, floor_to(order_by[0], HOUR_US))
    chunk_keys = [*keys, "_chunk"]
    max_lag = len(output_cols)
    chunk_tails = (
        top_per_key(
            chunked, chunk_keys, [desc(column) for column in order_by], max_lag, "_back"
        )
        .groupBy(*chunk_keys)
        .agg(
            *named_exprs(
                tail=f"sort_array(collect_list(struct(_back, {value_col})), false).{value_col}"
            )
        )
    )
    cross_chunk_window = (
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(-max_lag, -1)
    )
    carry = chunk_tails.select(
        *chunk_keys,
        flatten(collect_list("tail").over(cross_chunk_window)).alias("_far"),
    )
    local_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    lags = list(enumerate(output_cols, start=1))
    local_cols = {
        name: lag(value_col, offset).over(local_window) for offset, name in lags
    }
    lag_exprs = {
        name: f"ifnull({name}, try_element_at(_far, _row - {offset + 1}))"
        for offset, name in lags
    }
    local_lags = chunked.withColumns(
        {**local_cols, "_row": row_number().over(local_window)}
    )
    return local_lags.join(carry, chunk_keys).select(
        *df.columns, *named_exprs(**lag_exprs)
    )


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    chunk: ColumnOrName,
    order_by: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Number each key's runs of consecutive rows with the same non-null ``value_col``, from 1."""
    chunk_keys = [*keys, "_chunk"]
    local_window = Window.partitionBy(*chunk_keys).orderBy(order_by)
    local_runs = (
        df.withColumn("_chunk", as_column(chunk))
        .withColumn(
            "_opens", ~lag(value_col).over(local_window).eqNullSafe(col(value_col))
        )
        .withColumn("_run", count_if("_opens").over(local_window))
    )
    chunk_summaries = local_runs.groupBy(*chunk_keys).agg(
        *named_exprs(
            runs="max(_run)",
            head=f"min_by({value_col}, _run)",
            tail=f"max_by({value_col}, _run)",
        )
    )
    cross_chunk_window = Window.partitionBy(*keys).orderBy("_chunk")
    offsets = chunk_summaries.withColumn(
        "continues", lag("tail").over(cross_chunk_window) == col("head")
    ).select(
        *chunk_keys,
        (
            F.sum(F.expr("runs - if(continues, 1, 0)")).over(cross_chunk_window)
            - col("runs")
        ).alias("_offset"),
    )
    return local_runs.join(offsets, chunk_keys).select(
        *df.columns, *named_exprs(**{output_col: "_offset + _run"})
    )


def _with_chunk_key(df: DataFrame, chunk: Column) -> DataFrame:
    """Add a non-nullable ``_chunk`` column.

    A nullable join key would add a null filter to one side of the join, forcing a separate scan.
    """
    return df.withColumn("_chunk", coalesce(chunk, lit(0)))


def _preceding_window(
    partition_cols: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
