"""Compute the outputs to deliver to a set of folders."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from coursetrail.geo.resolve import distinct_ips, enrich_geo, make_offline_resolver
from coursetrail.matching.inputs import filter_eligible_submissions
from coursetrail.plans.activity import build_activity_rows
from coursetrail.plans.exports import (
    ACTIVITY,
    OUTPUT_KINDS,
    SUBMISSIONS,
    SUMMARY,
    Output,
)
from coursetrail.plans.forensics import build_forensic_rows, get_extract_submissions
from coursetrail.plans.options import DEFAULT_OPTIONS, AuditOptions
from coursetrail.plans.report import count_lines, select_report_columns, summary_lines
from coursetrail.plans.scope import AuditScope
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import materialize, materialize_with_count


def prepare_outputs(
    tables: Tables,
    requests: DataFrame,
    kinds: Collection[str] = OUTPUT_KINDS,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> list[Output]:
    """Build ready-to-write outputs of the given kinds for valid audit requests.

    Each extract is materialized once, since sorting, counting and the summary all read it. Only
    the distinct IP addresses across both extracts are geolocated, in one pass. If the summary is
    requested without its extract, unused columns are pruned before shuffling and materializing.
    """
    if not kinds or not set(kinds) <= set(OUTPUT_KINDS):
        raise ValueError(
            f"kinds must be one or more of {', '.join(OUTPUT_KINDS)}, not {list(kinds)}"
        )
    scope = AuditScope(requests, tables.pseudonyms)
    extracts = {}
    if ACTIVITY in kinds:
        extracts[ACTIVITY] = materialize_with_count(
            build_activity_rows(tables, scope, options.zone)
        )
    if SUBMISSIONS in kinds or SUMMARY in kinds:
        forensic_rows = build_forensic_rows(tables, scope, options)
        projected = (
            forensic_rows
            if SUBMISSIONS in kinds
            else select_report_columns(forensic_rows)
        )
        extracts[SUBMISSIONS] = materialize_with_count(projected)

    resolver = options.resolver or make_offline_resolver(
        tables.geo_primary, tables.geo_fallback
    )
    ip_geo = materialize(resolver(distinct_ips(*(df for df, _ in extracts.values()))))
    write_options = options.rows_per_part, options.extract_format
    outputs = {
        kind: Output(kind, enrich_geo(df, ip_geo), row_count, *write_options)
        for kind, (df, row_count) in extracts.items()
    }
    if SUMMARY in kinds:
        lines = summary_lines(outputs[SUBMISSIONS].rows, requests, options.notice)
        outputs[SUMMARY] = Output(
            SUMMARY, *materialize_with_count(lines), options.rows_per_part
        )
    return [outputs[kind] for kind in OUTPUT_KINDS if kind in kinds]


def count_outputs(
    tables: Tables, requests: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the expected ``row_count`` of each output kind per valid audit request.

    Matching, geolocation and materialization are skipped, as they do not affect row counts.
    """
    scope = AuditScope(requests, tables.pseudonyms)
    activity_counts = (
        build_activity_rows(tables, scope, options.zone).groupBy("request_id").count()
    )
    eligible = filter_eligible_submissions(tables.submissions, options.rules)
    report_counts = count_lines(
        get_extract_submissions(eligible, tables, scope, options.dedupe), requests
    )
    unpivot_expr = f"""stack(3, '{ACTIVITY}', ifnull(count, 0), '{SUBMISSIONS}', submissions,
                          '{SUMMARY}', lines) AS (kind, row_count)"""
    return (
        report_counts.join(activity_counts, "request_id", "left")
        .selectExpr("folder", "request_id", unpivot_expr)
        .select("folder", "kind", "request_id", "row_count")
    )
