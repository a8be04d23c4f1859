"""Streaming sessionization and submit error counts that stay exact with late or duplicate rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import DEFAULT_RULES, MatchRules, is_submit_route
from coursetrail.functions.times import DAY_US, MINUTE_US
from coursetrail.operators.joins import materialize_distinct_keys
from coursetrail.operators.spans import with_span_times
from coursetrail.sources.landing import with_log_date
from coursetrail.sources.schemas import get_schema_ddl
from coursetrail.storage.daily_table import (
    DatePartitionedTable,
    build_day_overlap_sql,
    include_adjacent_days,
)
from coursetrail.storage.keyed_table import KeyedTable
from coursetrail.storage.scratch import materialize, materialize_with_count
from coursetrail.streaming.job import StreamJob
from coursetrail.usage.visits import (
    INACTIVITY_GAP_MINUTES,
    build_activity_spans,
    merge_into_visits,
)


class LiveVisits(StreamJob):
    """Maintains each user's visits. A late-arriving row may extend a visit or merge two.

    Each web request is stored with the id of the batch it first arrived in, and is counted only in
    that batch. Visits are updated at most once per batch id, so replays never double-count.
    """

    _COLUMNS = ("id", "user_id", "timestamp", "participated")

    def __init__(
        self, spark: SparkSession, root: str, gap_minutes: int = INACTIVITY_GAP_MINUTES
    ) -> None:
        super().__init__(root)
        self.pause_minutes = gap_minutes
        seen_schema = f"{get_schema_ddl('web_logs', self._COLUMNS)}, batch_no bigint"
        self.seen = DatePartitionedTable(spark, f"{root}/seen", seen_schema)
        self.visits = KeyedTable(
            spark,
            f"{root}/visits",
            "user_id bigint, from_us bigint, to_us bigint, log_rows bigint, participations bigint",
            keys=["user_id", "from_us", "to_us"],
            cluster_by=["to_us"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_log_date(
            stream_df.where("user_id IS NOT NULL").select(*self._COLUMNS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self.seen.append_new(
            batch_df.selectExpr("*", f"{batch_id}L AS batch_no")
        )
        new_logs = self.seen.read(days).where(f"batch_no = {batch_id}")
        spans, span_count = materialize_with_count(
            build_activity_spans(new_logs, self.pause_minutes)
        )
        if not span_count:
            return
        existing_visits = materialize(self._visits_near(spans, days))
        merged_visits = materialize(
            merge_into_visits(spans.unionByName(existing_visits), self.pause_minutes)
        )
        superseded_visits = existing_visits.join(
            merged_visits, list(self.visits.keys), "left_anti"
        )
        self.visits.merge(merged_visits, superseded_visits, version=batch_id + 1)

    def _visits_near(self, spans: DataFrame, days: list[date]) -> DataFrame:
        """Read the stored visits that could merge with a new span, matching on user and day."""
        gap_us = self.pause_minutes * MINUTE_US
        active_user_days = materialize_distinct_keys(
            _explode_by_day(spans, gap_us), ["user_id", "day"]
        )
        overlap_predicate = build_day_overlap_sql("from_us", "to_us", days, gap_us)

        def filter_candidate_visits(stored_df: DataFrame) -> DataFrame:
            visit_days = _explode_by_day(stored_df.where(overlap_predicate), 0)
            return (
                visit_days.join(active_user_days, ["user_id", "day"], "left_semi")
                .drop("day")
                .distinct()
            )

        return self.visits.read(filter_candidate_visits)

    def result(self) -> DataFrame:
        """Return all visits so far, including those still open."""
        return with_span_times(self.visits.read()).select(
            "user_id", "started_at", "ended_at", "log_rows", "participations"
        )


class SubmitErrorMonitor(StreamJob):
    """Counts submit requests and failures in one-hour windows that slide every 15 minutes.

    Distinct user counts are not additive across batches, so each window affected by a batch is
    recomputed from the stored submit requests.
    """

    _COLUMNS = ("id", "user_id", "timestamp", "http_status")

    def __init__(
        self, spark: SparkSession, root: str, rules: MatchRules = DEFAULT_RULES
    ) -> None:
        super().__init__(root)
        self.rules = rules
        self.submits = DatePartitionedTable(
            spark, f"{root}/submits", get_schema_ddl("web_logs", self._COLUMNS)
        )
        self.windows = KeyedTable(
            spark,
            f"{root}/windows",
            "window_start timestamp_ntz, submits bigint, failures bigint, users_affected bigint",
            ["window_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_log_date(
            stream_df.where(is_submit_route(self.rules)).select(*self._COLUMNS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days = include_adjacent_days(self.submits.append_new(batch_df))
        affected_windows = materialize_distinct_keys(
            _assign_sliding_windows(batch_df), ["window_start"]
        )
        counts = (
            _assign_sliding_windows(self.submits.read(days))
            .join(affected_windows, "window_start", "left_semi")
            .groupBy("window_start")
            .agg(
                *named_exprs(
                    submits="count(*)",
                    failures="count_if(http_status >= 400)",
                    users_affected="count(DISTINCT if(http_status >= 400, user_id, NULL))",
                )
            )
        )
        self.windows.merge(counts.where("failures > 0"))

    def result(self) -> DataFrame:
        """Return the windows with at least one failure."""
        return self.windows.read()


def _explode_by_day(spans: DataFrame, margin_us: int) -> DataFrame:
    first_day = f"(from_us - {margin_us}) DIV {DAY_US}"
    last_day = f"(to_us + {margin_us}) DIV {DAY_US}"
    return spans.selectExpr("*", f"explode(sequence({first_day}, {last_day})) AS day")


def _assign_sliding_windows(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "window_start", window("timestamp", "1 hour", "15 minutes")["start"]
    )
