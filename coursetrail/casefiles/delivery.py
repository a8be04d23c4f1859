"""Write case files, in full or incrementally, and record them in the manifest.

The report of an incremental run shows which files to redeliver. All other files stay
byte-identical, so the copies and digests that recipients already hold remain valid.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from coursetrail.casefiles.custody import get_case_manifest, record_case_files
from coursetrail.casefiles.handover import case_files, write_case_files
from coursetrail.operators.joins import union_all
from coursetrail.plans.delivery import prepare_outputs
from coursetrail.plans.exports import (
    OUTPUT_KINDS,
    Output,
    fingerprint_exports,
    get_latest_request_per_folder,
    filter_output_by_owners,
)
from coursetrail.plans.options import DEFAULT_OPTIONS, AuditOptions
from coursetrail.plans.requests import get_valid_requests
from coursetrail.plans.rerun import IS_OUTDATED, REPAIRED, UNCHANGED, outcome
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import (
    discarding_intermediates,
    materialize,
    materialize_with_metrics,
)
from coursetrail.storage.walk import hash_files

_REPORT_COLUMNS = (
    "folder",
    "kind",
    "request_id",
    "file_name",
    "path",
    "row_count",
    "outcome",
)


def deliver_case_files(
    tables: Tables,
    requests: DataFrame,
    root: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    changed_only: bool = False,
    repair: bool = False,
) -> DataFrame:
    """Write the requests' case files, update the manifest, and report each file's ``outcome``.

    By default every file is written and reported as ``new``. With ``changed_only``, a file already
    recorded for the same request is rewritten only if its rows have ``changed``; otherwise it is
    ``unchanged`` and not opened. ``repair`` implies ``changed_only``, but also hashes the unchanged
    files and rewrites altered or missing ones as ``repaired``. No files are deleted, and an
    interrupted run is safe to retry.
    """
    manifest = get_case_manifest(requests.sparkSession, root)
    with discarding_intermediates(requests.sparkSession) as retain:
        latest_requests = materialize(
            get_latest_request_per_folder(get_valid_requests(requests, options.zone))
        )
        outputs = prepare_outputs(tables, latest_requests, OUTPUT_KINDS, options)
        files = _with_content_fingerprints(
            case_files(latest_requests), latest_requests, outputs
        )
        previous_files = manifest.read_matching(files, ["path"]).where(
            lit(changed_only or repair)
        )
        comparison = _compare_with_previous(files, previous_files)
        if repair:
            comparison = _flag_corrupted_files(materialize(comparison), root)
        row_count_exprs = {
            kind: f"sum(if({IS_OUTDATED} AND kind = '{kind}', row_count, NULL))"
            for kind in OUTPUT_KINDS
        }
        comparison, outdated_row_counts = materialize_with_metrics(
            comparison, **row_count_exprs
        )

        outdated_files = comparison.where(IS_OUTDATED)
        pending_outputs = [
            filter_output_by_owners(
                output,
                outdated_files.where(col("kind") == output.kind),
                outdated_row_counts[output.kind],
            )
            for output in outputs
            if outdated_row_counts[output.kind] is not None
        ]
        if pending_outputs:
            if manifest.version:
                manifest.merge(deletes=outdated_files)
            write_case_files(pending_outputs, outdated_files, root)
            record_case_files(outdated_files, root)
        return retain(materialize(comparison.select(*_REPORT_COLUMNS)))


def _with_content_fingerprints(
    files: DataFrame, latest_requests: DataFrame, outputs: list[Output]
) -> DataFrame:
    """Add each file's content fingerprint, which is independent of extract format and part size."""
    normalized_outputs = (
        Output(output.kind, output.rows, output.row_count) for output in outputs
    )
    fingerprints = union_all(
        fingerprint_exports(latest_requests, output) for output in normalized_outputs
    )
    return materialize(files.join(fingerprints, ["folder", "kind", "request_id"]))


def _compare_with_previous(files: DataFrame, previous_files: DataFrame) -> DataFrame:
    join_keys = ["path", "request_id"]
    previous_hashes = previous_files.selectExpr(
        *join_keys, "sha256 AS recorded", "content AS content_before"
    )
    return files.join(previous_hashes, join_keys, "left").withColumn(
        "outcome", outcome("recorded")
    )


def _flag_corrupted_files(comparison: DataFrame, root: str) -> DataFrame:
    unchanged_files = comparison.where(col("outcome") == UNCHANGED).selectExpr(
        "path AS place", "'' AS name"
    )
    digests = hash_files(unchanged_files, root).selectExpr(
        "place AS path", "sha256 AS found"
    )
    outcome_sql = f"if({IS_OUTDATED} OR found = recorded, outcome, '{REPAIRED}')"
    return comparison.join(digests, "path", "left").withColumn(
        "outcome", expr(outcome_sql)
    )
