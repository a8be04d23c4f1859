"""Refresh delivered activity extracts with late-arriving log rows."""

from pyspark.sql import DataFrame

from coursetrail.plans.audit import AuditRun, next_run_no, write_recorded
from coursetrail.plans.delivery import prepare_outputs
from coursetrail.plans.exports import (
    ACTIVITY,
    count_export_rows,
    filter_output_by_owners,
)
from coursetrail.plans.options import DEFAULT_OPTIONS, AuditOptions
from coursetrail.plans.scope import AuditScope
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import materialize, materialize_with_metrics


def refresh_activity_exports(
    tables: Tables,
    late_logs: DataFrame,
    requests: DataFrame,
    root: str,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Rewrite delivered extracts that have new rows and return the status of all delivered extracts.

    ``tables.web_logs`` must include ``late_logs``. Only requests that cover a late-arriving row are
    recomputed. The log is append-only, so an extract is outdated if and only if its row count has
    changed; a late duplicate of an exported row has no effect.
    """
    run = AuditRun(tables, requests, root, options)
    progress_records = run.progress.read(lambda df: df.where(f"kind = '{ACTIVITY}'"))
    previous_counts = progress_records.selectExpr(
        "folder", "request_id", "row_count AS rows_before"
    )
    delivered = materialize(run.owners.join(previous_counts, ["folder", "request_id"]))

    late_logs_in_scope = AuditScope(delivered, tables.pseudonyms).join_logins(
        late_logs, "timestamp"
    )
    affected_owners = materialize(
        delivered.join(late_logs_in_scope.select("request_id").distinct(), "request_id")
    )
    (output,) = prepare_outputs(tables, affected_owners, [ACTIVITY], options)
    comparison, metrics = materialize_with_metrics(
        delivered.join(
            count_export_rows(affected_owners, output), ["folder", "request_id"], "left"
        )
        .selectExpr("*", "ifnull(row_count, rows_before) AS rows_after")
        .selectExpr("*", "rows_after <> rows_before AS rewritten"),
        size="ifnull(sum(if(rewritten, rows_after, 0)), 0)",
    )

    outdated = comparison.where("rewritten")
    run_no = next_run_no(run.progress)
    write_recorded(
        filter_output_by_owners(output, outdated, metrics["size"]),
        outdated,
        root,
        run_no,
    )
    if run.manifest.version:
        run.write_manifest()
    return comparison.select(
        "folder", "request_id", "rows_before", "rows_after", "rewritten"
    )
