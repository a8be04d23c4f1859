"""A persisted match table, updated incrementally as late-arriving logs come in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, lit

from coursetrail.functions.evidence import DEFAULT_RULES, MatchRules
from coursetrail.functions.times import to_micros
from coursetrail.matching.best import best_match
from coursetrail.matching.candidates import candidate_order
from coursetrail.matching.inputs import prefilter_logs, with_submit_time
from coursetrail.operators.joins import union_all
from coursetrail.operators.nearest import filter_by_probe_buckets
from coursetrail.operators.ranking import first_per_key
from coursetrail.storage.daily_table import materialize_with_days, build_day_overlap_sql
from coursetrail.storage.keyed_table import KeyedTable
from coursetrail.storage.scratch import materialize

_SUBMISSION_COLUMNS = (
    "submission_id",
    "user_id",
    "assignment_id",
    "submitted_at",
    "at_us",
)
_SCHEMA = """submission_id bigint, user_id bigint, assignment_id bigint, submitted_at timestamp_ntz,
    at_us bigint, match_tier int, log_id bigint, log_time timestamp_ntz, remote_ip string,
    offset_us bigint, distance_us bigint"""


class MatchStore:
    """A table at ``path`` holding the current best match for each eligible submission."""

    def __init__(
        self, spark: SparkSession, path: str, rules: MatchRules = DEFAULT_RULES
    ) -> None:
        self.table = KeyedTable(
            spark, path, _SCHEMA, ["submission_id"], cluster_by=["at_us"]
        )
        self.rules = rules

    def refresh(
        self, new_submissions: DataFrame, new_logs: DataFrame, all_logs: DataFrame
    ) -> None:
        """Match new submissions and re-evaluate stored matches against new log rows.

        ``all_logs`` must contain every log row near the new submissions, including the new rows.
        Stored submissions are not rematched against old log rows, which their current match already
        outranks. Only changed rows are upserted, so a refresh is idempotent.
        """
        submissions = with_submit_time(new_submissions).select(*_SUBMISSION_COLUMNS)
        filtered_logs = prefilter_logs(all_logs, new_submissions, self.rules)
        nearby_logs = filter_by_probe_buckets(
            _with_event_time(filtered_logs),
            submissions,
            ["user_id"],
            self.rules.window_us,
        )
        new_matches = best_match(submissions, nearby_logs, self.rules)
        if not self.table.version:
            self.table.merge(new_matches)
            return
        stored_matches = materialize(self._stored_near(new_logs))
        late_logs = prefilter_logs(new_logs, stored_matches, self.rules)
        late_matches = best_match(
            stored_matches.select(*_SUBMISSION_COLUMNS), late_logs, self.rules
        )
        candidates = union_all(
            [
                new_matches,
                late_matches,
                stored_matches.withColumn("is_stored", lit(True)),
            ]
        )
        order = [*candidate_order(), asc_nulls_last("is_stored")]
        best_matches = first_per_key(candidates, ["submission_id"], order)
        self.table.merge(best_matches.where("is_stored IS NULL"))

    def changes_since(self, version: int) -> DataFrame:
        """Compare each match with an earlier table version: inserted, updated or unchanged."""
        previous = self.table.read(as_of=version).selectExpr(
            "submission_id", "log_id AS previous_log_id", "match_tier AS previous_tier"
        )
        change_sql = """CASE WHEN previous_tier IS NULL THEN 'inserted'
                         WHEN log_id IS DISTINCT FROM previous_log_id THEN 'updated'
                         ELSE 'unchanged' END"""
        current = self.table.read().select("submission_id", "log_id", "match_tier")
        return current.join(previous, "submission_id", "left").withColumn(
            "change", expr(change_sql)
        )

    def _stored_near(self, logs: DataFrame) -> DataFrame:
        """Read the stored matches that ``logs`` may affect, skipping files for other days."""
        radius_us = self.rules.window_us
        log_times, _, days = materialize_with_days(
            logs.select("user_id", "timestamp"), "timestamp"
        )
        overlap_sql = build_day_overlap_sql("at_us", "at_us", days, radius_us)
        return self.table.read(
            lambda rows: filter_by_probe_buckets(
                rows.where(overlap_sql),
                _with_event_time(log_times),
                ["user_id"],
                radius_us,
            )
        )


def _with_event_time(logs: DataFrame) -> DataFrame:
    return logs.withColumn("at_us", to_micros("timestamp"))
