"""Filter rows to an audit's scope: the requested logins and time ranges."""

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, expr, lit

from coursetrail.functions.columns import ColumnOrName, as_column, named_exprs
from coursetrail.functions.times import DAY_US, MINUTE_US, from_micros, to_micros
from coursetrail.operators.bloom import WORD_BYTES, BloomFilter
from coursetrail.operators.joins import salt_hot_keys
from coursetrail.storage.daily_table import PARTITION_COLUMN
from coursetrail.storage.scratch import materialize_with_metrics

BROADCAST_BYTES = 128 << 20
NUM_SLOTS = 16

# If a user has at most this many ranges, each of their rows is checked against all of them.
RANGE_COUNT_THRESHOLD = 16

_FIXED_ROW_BYTES = 80
_USER_ROW_BYTES = 24


def select_logins(pseudonyms: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per request and user with an exact login match.

    ``login_rows`` is the number of pseudonym rows for that login and user.
    """
    logins_df = (
        pseudonyms.where("user_id IS NOT NULL")
        .groupBy(expr("unique_id AS username"), "user_id")
        .agg(*named_exprs(login_rows="count(*)"))
    )
    return requests.join(logins_df, "username")


def in_time_range(
    time_column: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Check whether a timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    timestamp = as_column(time_column)
    return (timestamp >= as_column(start)) & (timestamp < as_column(end))


def filter_time_range(
    df: DataFrame, time_column: str, start: Column, end: Column
) -> DataFrame:
    """Filter to a constant time range, pruning date partitions if the table has them."""
    if PARTITION_COLUMN in df.columns:
        df = df.where(
            col(PARTITION_COLUMN).between(start.cast("date"), end.cast("date"))
        )
    return df.where(in_time_range(time_column, start, end))


class AuditScope:
    """The users and time ranges of a set of valid requests, materialized once with statistics.

    The statistics provide literal filters for predicate pushdown and date partition pruning, and
    determine whether the scope is small enough to broadcast. The join key is the user and a slot
    (the day modulo ``NUM_SLOTS``). This avoids comparing short ranges with most of a very active
    user's rows, while even a range spanning decades is replicated only ``NUM_SLOTS`` times. In a
    broadcast join, a user with at most ``RANGE_COUNT_THRESHOLD`` ranges gets a single slot, so
    about a million such ranges fit.

    A scope too large to broadcast uses a shuffle join, salting each hot user in proportion to their
    share of the rows. The input is first filtered at the scan to the audited users, whose ids are
    much cheaper to broadcast. If the ids also exceed the size limit, a Bloom filter that fits
    within it is used instead.
    """

    def __init__(
        self,
        requests: DataFrame,
        pseudonyms: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        ranges_df = requests.select("request_id", "username", "start_utc", "end_utc")
        accounts_df = select_logins(pseudonyms, ranges_df).withColumns(
            {
                "start_us": to_micros("start_utc"),
                "end_us": to_micros("end_utc"),
                "crowded": count("*").over(Window.partitionBy("user_id"))
                > RANGE_COUNT_THRESHOLD,
            }
        )
        row_bytes_sql = f"({_FIXED_ROW_BYTES} + octet_length(username))"
        slot_count_sql = f"least(abs(end_us - start_us) DIV {DAY_US} + 2, {NUM_SLOTS})"
        self._accounts, self._extent = materialize_with_metrics(
            accounts_df,
            crowded_size=f"ifnull(sum(if(crowded, {row_bytes_sql}, 0)), 0)",
            slots_size=f"ifnull(sum({row_bytes_sql} * if(crowded, {slot_count_sql}, 1)), 0)",
            users_size=f"count(*) * {_USER_ROW_BYTES}",
            start_us="ifnull(min(start_us), 0)",
            end_us="ifnull(max(end_us), 0)",
            first_user="ifnull(min(user_id), 0)",
            last_user="ifnull(max(user_id), 0)",
        )
        self._broadcast_bytes = broadcast_bytes

    def join_logins(self, df: DataFrame, time_column: str) -> DataFrame:
        """Join each row to every request covering it, adding the request's id, login and end."""
        joined_df = self._join(df, time_column, 0, "inner")
        return joined_df.selectExpr(
            *df.columns, "request_id", "username", "login_rows", "_end AS end_utc"
        )

    def restrict(
        self, df: DataFrame, time_column: str, margin_minutes: int = 0
    ) -> DataFrame:
        """Filter to rows covered by any request, with ranges extended by a margin on both sides."""
        return self._join(df, time_column, margin_minutes, "left_semi").select(
            *df.columns
        )

    def _join(
        self, df: DataFrame, time_column: str, margin_minutes: int, how: str
    ) -> DataFrame:
        margin_us = margin_minutes * MINUTE_US
        df = self._within_extent(df, time_column, margin_us)
        slot_sql = f"pmod(unix_date(CAST({time_column} AS date)), {NUM_SLOTS})"
        condition = expr("user_id = _user_id") & in_time_range(
            time_column, "_start", "_end"
        )
        margin_bytes = self._extent["crowded_size"] * math.ceil(2 * margin_us / DAY_US)
        if self._extent["slots_size"] + margin_bytes <= self._broadcast_bytes:
            slots_df = broadcast(self._slots(margin_minutes, by_day="crowded"))
            if self._extent["crowded_size"]:
                many_range_users_df = self._accounts.where("crowded").selectExpr(
                    "user_id", "true AS _crowded"
                )
                df = df.join(
                    broadcast(many_range_users_df.distinct()), "user_id", "left"
                )
                condition &= expr(f"if(_crowded, {slot_sql}, 0) = _slot")
        else:
            slots_df = self._slots(margin_minutes, by_day="true")
            df, slots_df = salt_hot_keys(
                self._of_audited_users(df), slots_df, "user_id", time_column
            )
            condition &= expr(f"{slot_sql} = _slot AND _salt = _slot_salt")
        renamed_df = slots_df.withColumnsRenamed(
            {"user_id": "_user_id", "_salt": "_slot_salt"}
        )
        return df.join(renamed_df, condition, how)

    @cached_property
    def _of_audited_users(self) -> Callable[[DataFrame], DataFrame]:
        users_df = self._accounts.select("user_id").distinct()
        max_bytes = self._broadcast_bytes
        if (
            self._extent["users_size"] <= max_bytes
            or (user_count := users_df.count()) * _USER_ROW_BYTES <= max_bytes
        ):
            return lambda df: df.join(broadcast(users_df), "user_id", "left_semi")
        if max_bytes < WORD_BYTES:
            return lambda df: df
        bloom_filter = BloomFilter.of(users_df, "user_id", user_count, max_bytes)
        return lambda df: bloom_filter.admit(df, "user_id")

    def _slots(self, margin_minutes: int, by_day: str) -> DataFrame:
        """Explode ranges matching the ``by_day`` predicate into day slots; others use slot 0."""
        first_day_sql = "unix_date(CAST(_start AS date))"
        last_day_sql = "unix_date(CAST(_end AS date))"
        days_sql = f"sequence({first_day_sql}, least({last_day_sql}, {first_day_sql} + {NUM_SLOTS - 1}))"
        padded_df = self._accounts.where("start_utc < end_utc").selectExpr(
            "request_id",
            "username",
            "login_rows",
            "user_id",
            f"{by_day} AS _by_day",
            f"start_utc - INTERVAL {margin_minutes} MINUTES AS _start",
            f"end_utc + INTERVAL {margin_minutes} MINUTES AS _end",
        )
        exploded_df = padded_df.selectExpr(
            "*", f"explode(if(_by_day, {days_sql}, array(0))) AS _day"
        )
        return exploded_df.selectExpr("*", f"pmod(_day, {NUM_SLOTS}) AS _slot")

    def _within_extent(
        self, df: DataFrame, time_column: str, margin_us: int
    ) -> DataFrame:
        start = from_micros(lit(self._extent["start_us"] - margin_us))
        end = from_micros(lit(self._extent["end_us"] + margin_us))
        in_user_range = col("user_id").between(
            self._extent["first_user"], self._extent["last_user"]
        )
        return filter_time_range(df, time_column, start, end).where(in_user_range)
