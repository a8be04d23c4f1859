"""Continuous audits over a stream of web logs or a queue of audit requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unhex

from coursetrail.functions.times import LOCAL_ZONE, from_micros
from coursetrail.geo.resolve import enrich_geo
from coursetrail.plans.activity import build_activity_rows
from coursetrail.plans.audit import manifest_table, resume_audit
from coursetrail.plans.exports import ACTIVITY, EXTRACT_SCHEMAS
from coursetrail.plans.options import DEFAULT_OPTIONS, AuditOptions
from coursetrail.plans.scope import AuditScope
from coursetrail.sources.tables import Tables
from coursetrail.storage.daily_table import PARTITION_COLUMN, DatePartitionedTable
from coursetrail.storage.scratch import materialize
from coursetrail.streaming.job import StreamJob


class LiveActivityLog(StreamJob):
    """Appends incoming web requests to the activity log for a set of valid audit requests.

    Rows are deduplicated on a hash of their values and UTC timestamp, so a row is stored once even
    if it is redelivered with a different log id.
    """

    def __init__(
        self,
        tables: Tables,
        requests: DataFrame,
        ip_geo: DataFrame,
        root: str,
        zone: str = LOCAL_ZONE,
    ) -> None:
        super().__init__(root)
        self.tables, self.zone = tables, zone
        self.scope = AuditScope(requests, tables.pseudonyms)
        self.ip_geo = materialize(ip_geo)
        self.activity = DatePartitionedTable(
            requests.sparkSession,
            f"{root}/activity",
            f"request_id bigint, {EXTRACT_SCHEMAS[ACTIVITY]}, at_us bigint, digest binary",
            keys=["digest"],
            cluster_by=["request_id", "at_us"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        activity_df = build_activity_rows(
            self.tables.replace(web_logs=batch_df), self.scope, self.zone
        )
        # Digests don't compress, so add them after the geolocation shuffle.
        keyed_df = enrich_geo(activity_df, self.ip_geo).withColumns(
            {
                "digest": unhex(sha2(to_json(struct(*activity_df.columns)), 256)),
                PARTITION_COLUMN: from_micros("at_us").cast("date"),
            }
        )
        self.activity.append_new(keyed_df)

    def result(self) -> DataFrame:
        """Return the current activity log."""
        return self.activity.read().drop("at_us", "digest", PARTITION_COLUMN)


class AuditQueue(StreamJob):
    """Processes audit requests as they arrive.

    Each batch resumes the audit under the same root, so a replayed batch writes only missing
    output, and a request never overwrites a later request's directory, regardless of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        root: str,
        options: AuditOptions = DEFAULT_OPTIONS,
    ) -> None:
        super().__init__(root)
        self.tables, self.options = tables, options
        self.manifest = manifest_table(spark, root)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        resume_audit(self.tables, batch_df.distinct(), self.root, self.options)

    def result(self) -> DataFrame:
        """Return the manifest of all processed requests."""
        return self.manifest.read()
