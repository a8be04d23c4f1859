"""Streaming ingestion of web logs into the landing table."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.functions.columns import named_exprs
from coursetrail.sources.landing import NO_DATE, get_log_table, with_log_date
from coursetrail.sources.schemas import get_schema_ddl
from coursetrail.storage.daily_table import PARTITION_COLUMN
from coursetrail.storage.keyed_table import KeyedTable
from coursetrail.streaming.job import StreamJob


class LogLanding(StreamJob):
    """Stores deduplicated web requests by UTC date and quarantines those without a timestamp."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(root)
        self.logs = get_log_table(spark, root)
        self.quarantine = KeyedTable(
            spark, f"{root}/untimed_logs", get_schema_ddl("web_logs"), ["id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.logs.append_new(with_log_date(batch_df))
        self.quarantine.merge(batch_df.where("timestamp IS NULL").distinct())

    def result(self) -> DataFrame:
        """Count rows, distinct users and rows that arrived over an hour late, per log date."""
        all_logs = self.logs.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_logs.groupBy(
            *named_exprs(log_date=f"ifnull(string({PARTITION_COLUMN}), '{NO_DATE}')")
        ).agg(
            *named_exprs(
                log_rows="count(*)",
                users="count(DISTINCT user_id)",
                late_rows="count_if(received_at > timestamp + INTERVAL 1 HOUR)",
            )
        )
