"""An append-only, date-partitioned Parquet table that deduplicates on write."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, isnull, unix_date

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.times import DAY_US
from coursetrail.operators.joins import (
    broadcast_if_small,
    materialize_if_expensive,
    is_broadcastable,
    key_bytes_sql,
    materialize_distinct_keys,
)
from coursetrail.operators.ranking import first_per_key
from coursetrail.storage import files
from coursetrail.storage.layout import create_empty_df, estimate_write_tasks
from coursetrail.storage.scratch import (
    discarding_intermediates,
    materialize_with_metrics,
)

PARTITION_COLUMN = "log_date"

_EPOCH = date(1970, 1, 1)
_MAX_FILTER_TERMS = 32


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table deduplicated on ``keys``. Duplicates must fall in the same date partition.

    The table itself serves as the deduplication state, so duplicates are detected however late they
    arrive, and an interrupted load is safe to rerun. ``schema`` excludes the partition column
    ``log_date``. Within a partition, files are sorted by ``cluster_by`` and ``keys`` to enable data
    skipping. The leading sort column must be an integer with the same value across duplicates.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ("id",)
    cluster_by: Sequence[str] = ()

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table. If ``days`` is given, only those partitions are listed and read."""
        if days is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            partitions = {f"{PARTITION_COLUMN}={day}" for day in days} & set(
                files.children(self.spark, self.path)
            )
            paths = [f"{self.path}/{partition}" for partition in sorted(partitions)]
        schema = f"{self.schema}, {PARTITION_COLUMN} date"
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def append_new(self, df: DataFrame) -> list[date]:
        """Append the rows not already in the table, and return all partition dates in ``df``.

        Full rows are shuffled only once, unless a very large number of them already exist. Only
        rows that fall in existing partitions are checked against the table. ``df`` is evaluated
        more than once, so it must be deterministic.
        """
        with discarding_intermediates(self.spark):
            incoming_df = materialize_if_expensive(df)
            daily_stats = self._measure_days(incoming_df)
            if daily_stats:
                existing_partitions = set(files.children(self.spark, self.path))
                overlap_stats = [
                    day
                    for day in daily_stats
                    if f"{PARTITION_COLUMN}={_EPOCH + timedelta(day.number)}"
                    in existing_partitions
                ]
                new_df = self._unseen(
                    incoming_df,
                    overlap_stats,
                    sum(day.key_bytes for day in overlap_stats),
                )
                self._append(
                    new_df,
                    estimate_write_tasks(
                        self.spark, sum(day.row_count for day in daily_stats)
                    ),
                )
        return _epoch_days_to_dates(day.number for day in daily_stats)

    def unseen(self, incoming_df: DataFrame, key_bytes: int) -> DataFrame:
        """Return the incoming rows not already in the table, given the measured size of their keys.

        Existing rows are filtered at the scan by the batch's dates, its per-day range of the sort
        column, and its keys. Shuffle volume therefore scales with the batch rather than the table.
        """
        return self._unseen(incoming_df, self._measure_days(incoming_df), key_bytes)

    @property
    def _order(self) -> list[str]:
        return list(dict.fromkeys([*self.cluster_by, *self.keys]))

    def _measure_days(self, df: DataFrame) -> list[Row]:
        """Collect per-day statistics.

        Each row has the epoch day, the leading sort column's min, max and null flag, ``row_count``
        and ``key_bytes``, in that order.
        """
        sort_column = self._order[0]
        range_aggs = (
            F.min(sort_column),
            F.max(sort_column),
            bool_or(isnull(sort_column)),
        )
        size_aggs = named_exprs(
            row_count="count(*)", key_bytes=key_bytes_sql(self.keys)
        )
        return (
            df.groupBy(unix_date(PARTITION_COLUMN).alias("number"))
            .agg(*range_aggs, *size_aggs)
            .collect()
        )

    def _unseen(
        self, incoming_df: DataFrame, daily_stats: list[Row], key_bytes: int
    ) -> DataFrame:
        keys = list(self.keys)
        range_filter_sql = build_range_filter_sql(
            self._order[0], [day[:4] for day in daily_stats]
        )
        epoch_days = [day.number for day in daily_stats]
        existing_df = self.read(_epoch_days_to_dates(epoch_days)).where(
            range_filter_sql
        )
        incoming_keys_df = incoming_df.where(
            unix_date(PARTITION_COLUMN).isin(epoch_days)
        ).select(keys)
        duplicates_df = existing_df.join(
            broadcast_if_small(incoming_keys_df, key_bytes), keys, "left_semi"
        )
        # Even a large batch usually matches few existing rows, in which case it isn't shuffled.
        if is_broadcastable(key_bytes):
            duplicate_keys_df = broadcast(duplicates_df.select(keys))
        else:
            duplicate_keys_df = materialize_distinct_keys(duplicates_df, keys)
        return incoming_df.join(duplicate_keys_df, keys, "left_anti").select(
            *existing_df.columns
        )

    def _append(self, df: DataFrame, num_tasks: int) -> None:
        """Append rows, using range rather than hash partitioning to spread skewed days over tasks.

        Deduplication reuses the sort that the output files already require.
        """
        sort_columns = [PARTITION_COLUMN, *self._order]
        repartitioned_df = df.repartitionByRange(num_tasks, *sort_columns)
        deduplicated_df = first_per_key(
            repartitioned_df,
            [*sort_columns, *df.drop(*sort_columns).columns],
            [PARTITION_COLUMN],
        )
        deduplicated_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            PARTITION_COLUMN
        ).mode("append").parquet(self.path)


def build_range_filter_sql(
    column: str, daily_ranges: Sequence[tuple[int, int | None, int | None, bool]]
) -> str:
    """Build a pushdown filter that matches at least the rows in a column's per-day value ranges.

    Each range is ``(epoch_day, min, max, has_nulls)``. Every stored row is evaluated against every
    term, so in a long backfill adjacent days are merged into one term.
    """
    terms = []
    for group in batched(
        sorted(daily_ranges), max(1, -(-len(daily_ranges) // _MAX_FILTER_TERMS))
    ):
        epoch_days, min_values, max_values, null_flags = zip(*group)
        bounds = [value for value in min_values + max_values if value is not None]
        range_sql = (
            f"{column} >= {min(bounds)} AND {column} <= {max(bounds)}"
            if bounds
            else "false"
        )
        first_day_sql, last_day_sql = (
            f"date_from_unix_date({day})" for day in (epoch_days[0], epoch_days[-1])
        )
        value_filter_sql = f"{any(null_flags)} AND {column} IS NULL OR {range_sql}"
        terms.append(
            f"({PARTITION_COLUMN} >= {first_day_sql} AND {PARTITION_COLUMN} <= {last_day_sql} AND ({value_filter_sql}))"
        )
    return " OR ".join(terms) or "false"


def materialize_with_days(
    df: DataFrame, time_column: str
) -> tuple[DataFrame, int, list[date]]:
    """Return ``df`` materialized, with its row count and the distinct dates in ``time_column``."""
    materialized_df, metrics = materialize_with_metrics(
        df, row_count="count(*)", days=_build_distinct_days_sql(time_column)
    )
    return materialized_df, metrics["row_count"], _epoch_days_to_dates(metrics["days"])


def _build_distinct_days_sql(time_column: str) -> str:
    return f"collect_set(unix_date(CAST({time_column} AS date)))"


def _epoch_days_to_dates(epoch_days: Iterable[int]) -> list[date]:
    return sorted(_EPOCH + timedelta(epoch_day) for epoch_day in epoch_days)


def build_day_overlap_sql(
    start_us: str, end_us: str, days: Iterable[date], margin_us: int
) -> str:
    """Build a pushdown filter for time ranges that come within ``margin_us`` of any of ``days``."""
    epoch_days = {(day - _EPOCH).days for day in days}
    starts = sorted(
        n * DAY_US - margin_us for n in epoch_days if n - 1 not in epoch_days
    )
    ends = sorted(
        (n + 1) * DAY_US + margin_us for n in epoch_days if n + 1 not in epoch_days
    )
    intervals = zip(starts, ends, strict=True)
    return (
        " OR ".join(
            f"{end_us} >= {lower} AND {start_us} <= {upper}"
            for lower, upper in intervals
        )
        or "false"
    )


def include_adjacent_days(days: Iterable[date], margin_days: int = 1) -> set[date]:
    """Return ``days`` plus all dates within ``margin_days``, for windows that cross midnight."""
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(-margin_days, margin_days + 1)
        if date.min.toordinal() <= day.toordinal() + offset <= date.max.toordinal()
    }
