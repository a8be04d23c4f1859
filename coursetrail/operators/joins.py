"""Union helpers and skew-resistant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from coursetrail.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

BROADCAST_BYTES = 32 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(rows: DataFrame, *count_columns: str) -> DataFrame:
    """Repeat each row as many times as the product of its ``count_columns``."""
    for column in count_columns:
        rows = rows.selectExpr(
            "*", f"explode(array_repeat(0, int({column}))) AS _n"
        ).drop("_n")
    return rows


def fits_broadcast_threshold(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for a table is within the auto-broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def is_broadcastable(measured_bytes: int) -> bool:
    """Return whether a table of this size is small enough to broadcast."""
    return measured_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table's measured size is at most ``BROADCAST_BYTES``."""
    return broadcast(table) if is_broadcastable(measured_bytes) else table


def key_bytes_sql(keys: Sequence[str]) -> str:
    """Return a SQL aggregate giving an upper bound on the broadcast size of the key columns."""
    sizes_sql = " + ".join(
        f"8 + ifnull(octet_length(string({key})), 0)" for key in keys
    )
    return f"ifnull(sum(16 + {sizes_sql}), 0)"


def materialize_distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys of ``rows``, with a broadcast hint if they are small enough.

    A broadcast semi-join on the result filters a large table at scan time, before any shuffle.
    """
    distinct_keys, metrics = materialize_with_metrics(
        rows.select(*keys).distinct(), size=key_bytes_sql(keys)
    )
    return broadcast_if_small(distinct_keys, metrics["size"])


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` to both join sides, splitting each key by its frequency in ``rows``.

    A key with a third of the rows gets a third as many salts as there are shuffle partitions, and
    its ``lookup`` rows are replicated for each salt. There are always fewer hot keys than
    partitions, so their list stays small. Finding them takes an extra scan of the key in ``rows``.
    Set ``num_partitions`` if the join will not use the session's shuffle partition count.
    """
    num_partitions = num_partitions or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts, metrics = materialize_with_metrics(
        rows.groupBy(key).count(), total="sum(count)"
    )
    salt_counts = key_counts.selectExpr(
        key, f"ceil(count / {metrics['total'] or 1} * {num_partitions}) AS _salts"
    )
    hot_keys = broadcast(salt_counts.where("_salts > 1"))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return df.join(hot_keys, key, "left").select(
            *df.columns, expr(f"{salt_sql} AS _salt")
        )

    return (
        add_salt(rows, f"pmod(xxhash64({salt_by}), ifnull(_salts, 1))"),
        add_salt(lookup, "explode(sequence(0, ifnull(_salts, 1) - 1))"),
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table aggregated by the join keys.

    Spark broadcasts the lookup if it is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both sides come directly from a shuffle. A lookup grouped by the
    join keys would reuse its partitioning, so the keys are recomputed to force a new shuffle.
    """
    rekeyed_lookup = lookup.withColumns(
        {key: expr(f"greatest({key}, {key})") for key in keys}
    )
    return rows.join(rekeyed_lookup, list(keys), how)


def hybrid_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join rows to a lookup table with unique keys, handling skew even without AQE.

    A small lookup is broadcast in full. For a large one, only the hot keys' entries are broadcast,
    and rows with a hot or null key are joined without a shuffle. The other rows use a shuffle join.
    A key is hot if it has more than half the rows of an average partition, so there are fewer hot
    keys than twice the number of shuffle partitions.

    With a large lookup, ``rows`` is scanned to count its keys, and both inputs are scanned once per
    join branch. An input that needs a shuffle or a join to compute is therefore materialized first.
    """
    if fits_broadcast_threshold(lookup) or fits_broadcast_threshold(
        lookup := materialize_if_expensive(lookup)
    ):
        return rows.join(lookup, key, "left")
    rows = materialize_if_expensive(rows)
    hot_keys = broadcast(_find_hot_keys(rows, key))
    flagged = rows.join(hot_keys.withColumn("_hot", lit(True)), key, "left")
    is_hot_or_null = isnotnull("_hot") | isnull(key)
    broadcast_joined = flagged.where(is_hot_or_null).join(
        broadcast(lookup.join(hot_keys, key)), key, "left"
    )
    shuffle_joined = flagged.where(~is_hot_or_null).join(lookup, key, "left")
    return broadcast_joined.union(shuffle_joined).drop("_hot")


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` only if its physical plan contains a shuffle or broadcast exchange."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return materialize(rows) if "Exchange" in plan else rows


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = rows.groupBy(key).agg(count("*").alias("_rows"))
    materialized_counts, metrics = materialize_with_metrics(
        key_counts, total="ifnull(sum(_rows), 0)"
    )
    hot_keys = materialize(
        materialized_counts.where(
            col("_rows") > metrics["total"] / (2 * num_partitions)
        ).select(key)
    )
    drop_materialized(materialized_counts)
    return hot_keys


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Run a many-to-many inner join, distributing high-fan-out keys across tasks.

    AQE splits partitions by input size, so it misses keys with small input but large output. Each
    key's left rows are hashed into tiles of about ``tile_rows`` rows, and its right rows are
    replicated to every tile. ``left`` is read twice.
    """
    tile_counts = left.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {tile_rows}) AS _tiles")
    )
    tiled_left = lookup_join(left, tile_counts, keys).withColumn(
        "_tile", pmod(xxhash64(*left.columns), "_tiles")
    )
    replicated_right = lookup_join(right, tile_counts, keys).withColumn(
        "_tile", expr("explode(sequence(0, _tiles - 1))")
    )
    join_keys = [*keys, "_tile"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = tiled_left.repartition(num_partitions, *join_keys).join(
        replicated_right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined.drop("_tile", "_tiles")
