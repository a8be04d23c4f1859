"""Copy the log to a new table, excluding rows that are past their retention date.

Older rows stay on hold as long as an audit request needs them as evidence. Retained rows are copied
to a new log table and nothing is deleted: the old table's owner can verify the counts before
dropping it. An interrupted job therefore loses no data and is safe to rerun.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from coursetrail.plans.options import DEFAULT_OPTIONS, AuditOptions
from coursetrail.plans.requests import get_valid_requests
from coursetrail.plans.scope import AuditScope
from coursetrail.sources.landing import get_log_table, with_log_date
from coursetrail.sources.tables import Tables
from coursetrail.storage.daily_table import PARTITION_COLUMN
from coursetrail.storage.layout import estimate_write_tasks
from coursetrail.storage.scratch import discarding_intermediates, materialize


def retain_log(
    tables: Tables,
    requests: DataFrame,
    cutoff: datetime,
    root: str,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write log rows at or after ``cutoff``, plus older rows on audit hold, under ``root``.

    A valid request places a hold on the rows of its login's users within its time range, extended
    on both sides by the matching window. Its audit therefore returns the same results on the new
    table as on the full log. Rows with a null user are never held, and rows with a null timestamp
    are dropped, as in any landed log. A naive cutoff is treated as UTC. Raises ``ValueError`` if
    ``root`` already contains expired rows.

    Returns counts per UTC date: ``rows_before`` (distinct), ``rows_left_out``, ``rows_held``
    (before the cutoff) and ``rows_after``. The last two are read back from the new table.
    """
    spark = requests.sparkSession
    logs = with_log_date(tables.web_logs)
    is_before_cutoff = _is_before_cutoff(cutoff)
    target_table = get_log_table(spark, root)
    with discarding_intermediates(spark):
        scope = AuditScope(
            get_valid_requests(requests, options.zone), tables.pseudonyms
        )
        margin_minutes = options.rules.window_minutes
        on_hold_df = materialize(
            scope.restrict(logs.where(is_before_cutoff), "timestamp", margin_minutes)
        )
        if (
            not target_table.read()
            .where(is_before_cutoff)
            .join(on_hold_df, "id", "left_anti")
            .isEmpty()
        ):
            raise ValueError(
                f"The log under {root} holds expired rows; choose a new root"
            )
        target_table.append_new(logs.where(~is_before_cutoff).unionByName(on_hold_df))
    # Repartition before the distinct count so that per-task hash tables don't grow with the log.
    ids_df = logs.select(PARTITION_COLUMN, "id").repartition(
        estimate_write_tasks(spark, logs.count()), PARTITION_COLUMN, "id"
    )
    source_counts_df = ids_df.groupBy(PARTITION_COLUMN).agg(
        count_distinct("id").alias("rows_before")
    )
    target_aggs = count_if(is_before_cutoff).alias("rows_held"), count("*").alias(
        "rows_after"
    )
    return (
        source_counts_df.join(
            target_table.read().groupBy(PARTITION_COLUMN).agg(*target_aggs),
            PARTITION_COLUMN,
            "left",
        )
        .fillna(0)
        .selectExpr(
            f"string({PARTITION_COLUMN}) AS {PARTITION_COLUMN}",
            "rows_before",
            "rows_before - rows_after AS rows_left_out",
            "rows_held",
            "rows_after",
        )
    )


def _is_before_cutoff(cutoff: datetime) -> Column:
    """Build the cutoff predicate. The date check is redundant but enables partition pruning."""
    cutoff_utc = (
        cutoff.astimezone(UTC).replace(tzinfo=None) if cutoff.tzinfo else cutoff
    )
    cutoff_ts = lit(cutoff_utc.isoformat()).cast("timestamp_ntz")
    return (col(PARTITION_COLUMN) <= cutoff_ts.cast("date")) & (
        col("timestamp") < cutoff_ts
    )
