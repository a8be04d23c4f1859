"""Incremental matching of streaming submissions and web requests."""

import math

from pyspark.sql import DataFrame, SparkSession

from coursetrail.functions.evidence import DEFAULT_RULES, MatchRules
from coursetrail.functions.times import DAY_US
from coursetrail.matching.best import MATCH_COLUMNS
from coursetrail.matching.inputs import filter_eligible_submissions
from coursetrail.matching.store import MatchStore
from coursetrail.operators.joins import union_all
from coursetrail.sources.landing import get_log_table, with_log_date
from coursetrail.storage.daily_table import materialize_with_days, include_adjacent_days
from coursetrail.streaming.job import StreamJob


def union_input_streams(submissions: DataFrame, logs: DataFrame) -> DataFrame:
    """Union the two streams so that they share a single query and checkpoint."""
    return union_all(
        [
            submissions.selectExpr("struct(*) AS submission"),
            logs.selectExpr("struct(*) AS log"),
        ]
    )


class LiveMatches(StreamJob):
    """Maintains the best match for each submission in a stream from :func:`union_input_streams`.

    Web requests are stored for matching against submissions that arrive later. Those submissions
    read only the date partitions around their own date.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: MatchRules = DEFAULT_RULES
    ) -> None:
        super().__init__(root)
        self.rules = rules
        self.logs = get_log_table(spark, root)
        self.matches = MatchStore(spark, f"{root}/matches", rules)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_logs = with_log_date(batch_df.select("log.*").where("user_id IS NOT NULL"))
        self.logs.append_new(new_logs)
        submissions = filter_eligible_submissions(
            batch_df.select("submission.*"), self.rules
        )
        eligible_submissions, _, days = materialize_with_days(
            submissions, "submitted_at"
        )
        days_to_scan = include_adjacent_days(
            days, math.ceil(self.rules.window_us / DAY_US)
        )
        self.matches.refresh(
            eligible_submissions, new_logs, self.logs.read(days_to_scan)
        )

    def result(self) -> DataFrame:
        """Return the current best match for each submission."""
        return self.matches.table.read().select(*MATCH_COLUMNS)
