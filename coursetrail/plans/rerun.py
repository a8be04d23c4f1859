"""Rerun an audit and overwrite only the outputs that have changed.

Overwriting an output requires sorting, writing and hashing it again, and invalidates the checksums
given to its recipient. To avoid this, each output's rows are fingerprinted on delivery.
A rerun recomputes all rows but writes only outputs whose fingerprint differs. Unlike comparing row
counts, this also detects a renamed course, a new grade, a better match or a changed location.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from coursetrail.operators.joins import union_all
from coursetrail.plans.audit import AuditRun, next_run_no, write_recorded
from coursetrail.plans.custody import damaged_outputs
from coursetrail.plans.delivery import prepare_outputs
from coursetrail.plans.exports import (
    Output,
    fingerprint_exports,
    filter_output_by_owners,
)
from coursetrail.plans.options import DEFAULT_OPTIONS, AuditOptions
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import (
    discarding_intermediates,
    materialize,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)

NEW = "new"
CHANGED = "changed"
REPAIRED = "repaired"
UNCHANGED = "unchanged"
IS_OUTDATED = f"outcome <> '{UNCHANGED}'"

_REPORT_COLUMNS = (
    "folder",
    "kind",
    "request_id",
    "rows_before",
    "row_count AS rows_after",
    "outcome",
)


def rerun_audit(
    tables: Tables,
    requests: DataFrame,
    root: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    repair: bool = False,
) -> DataFrame:
    """Update the outputs for the given requests and return the ``outcome`` of each.

    An output is ``new`` if its folder has no completed output for that request, and ``changed`` if
    its rows, format or part size differ, or if it was recorded without a fingerprint. All others
    are ``unchanged`` and keep their files, checksums and original run number.

    Unchanged files are not read by default, so any corruption is left for ``verify_exports`` to
    detect. With ``repair``, they are hashed, and outputs that no longer match what was delivered
    are overwritten and marked ``repaired``. An interrupted rerun can be retried or resumed.
    """
    with discarding_intermediates(requests.sparkSession) as exclude_from_cleanup:
        run = AuditRun(tables, requests, root, options)
        owners = materialize(run.owners)
        run_no = next_run_no(run.progress)
        progress_records = materialize(run.progress.read_matching(owners, ["folder"]))
        reports = []
        for output in prepare_outputs(tables, owners, options=options):
            comparison = _compare_with_manifest(output, owners, progress_records)
            if repair:
                comparison = _mark_corrupt_outputs(
                    materialize(comparison), root, output.kind
                )
            reports.append(_replace_outdated(run, output, comparison, run_no))
        run.write_manifest()
        return exclude_from_cleanup(
            materialize(union_all(reports).selectExpr(*_REPORT_COLUMNS))
        )


def outcome(record_col: str) -> Column:
    """Classify an output by comparing ``content`` with ``content_before``.

    A null in ``record_col`` means there is no previous record, so the output is new.
    """
    is_unchanged = col("content").eqNullSafe(col("content_before"))
    return (
        when(isnull(record_col), NEW).when(is_unchanged, UNCHANGED).otherwise(CHANGED)
    )


def _compare_with_manifest(
    output: Output, owners: DataFrame, progress_records: DataFrame
) -> DataFrame:
    join_keys = ["folder", "kind", "request_id"]
    previous_outputs = progress_records.selectExpr(
        *join_keys, "row_count AS rows_before", "content AS content_before", "files"
    )
    return (
        fingerprint_exports(owners, output)
        .join(previous_outputs, join_keys, "left")
        .join(owners.select("folder", "stem"), "folder")
        .withColumn("outcome", outcome("rows_before"))
    )


def _mark_corrupt_outputs(comparison: DataFrame, root: str, kind: str) -> DataFrame:
    corrupt_outputs = damaged_outputs(
        comparison.where(col("outcome") == UNCHANGED), root, kind
    )
    flagged = comparison.join(
        corrupt_outputs.select("folder", lit(True).alias("damaged")), "folder", "left"
    )
    return flagged.withColumn("outcome", expr(f"if(damaged, '{REPAIRED}', outcome)"))


def _replace_outdated(
    run: AuditRun, output: Output, comparison: DataFrame, run_no: int
) -> DataFrame:
    """Write outdated outputs, deleting their records first so none refers to replaced files."""
    comparison, metrics = materialize_with_metrics(
        comparison,
        outputs=f"count_if({IS_OUTDATED})",
        size=f"sum(if({IS_OUTDATED}, row_count, 0))",
    )
    logger.info(
        "%d %s outputs under %s are out of date",
        metrics["outputs"],
        output.kind,
        run.root,
    )
    if metrics["outputs"]:
        outdated_keys = comparison.where(IS_OUTDATED).select(
            "folder", "kind", "request_id", "stem"
        )
        outdated = run.with_unrecorded(outdated_keys)
        if run.progress.version:
            run.progress.merge(deletes=outdated)
        write_recorded(
            filter_output_by_owners(output, outdated, metrics["size"]),
            outdated,
            run.root,
            run_no,
        )
    return comparison
