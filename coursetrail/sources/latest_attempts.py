"""A stored table of each student's latest attempt per assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from coursetrail.operators.ranking import first_per_key
from coursetrail.sources.schemas import get_schema_ddl
from coursetrail.storage.keyed_table import KeyedTable

_KEY_COLUMNS = ("user_id", "assignment_id")
_VALUE_COLUMNS = ("attempt", "submitted_at", "workflow_state", "score")
_VALID_ROW_FILTER = (
    "user_id IS NOT NULL AND assignment_id IS NOT NULL AND submitted_at IS NOT NULL"
)


class LatestAttempts:
    """The latest attempts table under ``root``, with a quarantine table for invalid submissions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = f"{get_schema_ddl('submissions', _KEY_COLUMNS)}, submission_id bigint, {get_schema_ddl('submissions', _VALUE_COLUMNS)}"
        self.table = KeyedTable(spark, f"{root}/latest_attempts", schema, _KEY_COLUMNS)
        self.quarantine = KeyedTable(
            spark,
            f"{root}/quarantined_submissions",
            get_schema_ddl("submissions"),
            ["id"],
        )

    def upsert(self, submissions: DataFrame) -> None:
        """Upsert a batch of submissions. Batches may arrive out of order or be replayed.

        A row replaces the existing one only if it is later by timestamp, then attempt, then id.
        """
        self.quarantine.merge(
            submissions.where(f"NOT ({_VALID_ROW_FILTER})").distinct()
        )
        valid_df = submissions.where(_VALID_ROW_FILTER).selectExpr(
            *_KEY_COLUMNS, "id AS submission_id", *_VALUE_COLUMNS, "true AS arrived"
        )
        latest_first = [
            desc("submitted_at"),
            desc("attempt"),
            desc("submission_id"),
            "arrived",
        ]
        incoming_df = first_per_key(valid_df, _KEY_COLUMNS, latest_first)
        existing_df = self.table.read_matching(incoming_df, _KEY_COLUMNS).withColumn(
            "arrived", lit(False)
        )
        self.table.merge(
            first_per_key(
                incoming_df.unionByName(existing_df), _KEY_COLUMNS, latest_first
            ).where("arrived")
        )
