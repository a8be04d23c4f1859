"""Command-line interface to the audit jobs, for ``python -m coursetrail`` and ``spark-submit``."""

import argparse
import logging
import os
import pkgutil
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coursetrail.casefiles.custody import get_case_manifest, verify_case_files
from coursetrail.casefiles.delivery import deliver_case_files
from coursetrail.casefiles.handover import measure_case_files
from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import DEFAULT_RULES, MatchRules
from coursetrail.functions.times import LOCAL_ZONE
from coursetrail.geo.cache import make_cached_resolver, geo_cache
from coursetrail.geo.fetch import CallLimits, calling, fetched_answers
from coursetrail.geo.networks import make_network_file_resolver
from coursetrail.geo.resolve import Resolver
from coursetrail.geo.urls import url_lookup
from coursetrail.operators.joins import union_all
from coursetrail.plans import audit
from coursetrail.plans.custody import INTACT
from coursetrail.plans.options import EXTRACT_FORMATS, ROWS_PER_PART, AuditOptions
from coursetrail.plans.requests import create_single_request
from coursetrail.plans.rerun import rerun_audit
from coursetrail.plans.retention import retain_log
from coursetrail.session import build_session
from coursetrail.sources.database import Database, is_connection_string
from coursetrail.sources.schemas import PLATFORM_TABLES
from coursetrail.sources.snapshot import open_snapshot, profile_tables, write_snapshot
from coursetrail.sources.tables import Tables
from coursetrail.storage.bucketed_table import list_superseded_segments
from coursetrail.storage.scratch import discarding_intermediates, materialize_with_count
from coursetrail.storage.versions import list_superseded_paths

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print its result.

    Exits with status 2 for invalid arguments or sources, and 1 if outputs fail verification.
    """
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("coursetrail").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with discarding_intermediates(spark):
            args.run(spark, args).show(_MAX_DISPLAY_ROWS, truncate=False)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _build_audit_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "tables", help="folder of NAME.parquet tables, or a connection string"
    )
    parser.add_argument("root", help="where the outputs go")
    parser.add_argument(
        "--snapshot", help="take the platform's tables from this snapshot root"
    )
    parser.add_argument(
        "--zone", default=LOCAL_ZONE, help="zone of typed and shown times"
    )
    parser.add_argument(
        "--window-minutes", type=int, default=DEFAULT_RULES.window_minutes
    )
    parser.add_argument(
        "--strict-url", action="store_true", help="match whole ids in URLs only"
    )
    parser.add_argument(
        "--dedupe", action="store_true", help="list each submission once"
    )
    parser.add_argument(
        "--rows-per-part", type=int, default=ROWS_PER_PART, help="rows in a file"
    )
    format_group = parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--format", choices=EXTRACT_FORMATS, help="the format of both extracts"
    )
    format_group.add_argument(
        "--case-files",
        action="store_true",
        help="write two Excel workbooks and a Word summary",
    )
    geo_group = parser.add_mutually_exclusive_group()
    geo_group.add_argument(
        "--network-file", help="locate offline, from a CSV file of blocks"
    )
    geo_group.add_argument(
        "--provider-urls",
        dest="lookups",
        nargs=2,
        metavar=("PRIMARY", "FALLBACK"),
        type=url_lookup,
        help="two URLs, each with {ip} in it, that answer with an address's location",
    )
    geo_group.add_argument(
        "--lookups",
        nargs=2,
        metavar=("PRIMARY", "FALLBACK"),
        type=pkgutil.resolve_name,
        help="two functions, each as module:name, that ask a provider for an address's location",
    )
    parser.add_argument("--calls-at-once", type=int, default=CallLimits.parallelism)
    parser.add_argument(
        "--geo-cache", help="keep what the providers say here, for all roots"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    audit_parser = _build_audit_parser()
    parser = argparse.ArgumentParser(
        prog="coursetrail", description="Learning-platform audits."
    )
    subparsers = parser.add_subparsers(required=True)

    login = subparsers.add_parser(
        "login", parents=[audit_parser], help="audit one login"
    )
    login.add_argument("username")
    login.add_argument("start", help="local date or time, included")
    login.add_argument("end", help="local date or time, excluded")
    login.add_argument(
        "--name", help="name of the output folder, by default the username"
    )
    login.set_defaults(run=_audit_login)

    requests = subparsers.add_parser(
        "requests", parents=[audit_parser], help="serve all audit_requests"
    )
    mode_group = requests.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume", action="store_true", help="write only the missing outputs"
    )
    mode_group.add_argument(
        "--changed-only",
        action="store_true",
        help="write only the missing and outdated outputs",
    )
    mode_group.add_argument(
        "--repair",
        action="store_true",
        help="like --changed-only, and replace damaged outputs too",
    )
    requests.set_defaults(run=_audit_requests)

    snapshot = subparsers.add_parser(
        "snapshot", help="copy the tables out of PostgreSQL"
    )
    snapshot.add_argument("root", help="where the snapshots are kept")
    snapshot.add_argument("--slices", type=int, default=8, help="connections per table")
    snapshot.add_argument(
        "--connection", help="a connection string, which wins over PG variables"
    )
    snapshot.set_defaults(run=_create_snapshot)

    verify = subparsers.add_parser(
        "verify", help="check delivered files against their digests"
    )
    verify.add_argument("root", help="where the outputs are")
    verify.set_defaults(run=_verify)

    retain = subparsers.add_parser(
        "retain", help="copy the log without its expired rows"
    )
    retain.add_argument(
        "tables", help="folder of NAME.parquet tables, or a connection string"
    )
    retain.add_argument("root", help="where the new log table goes")
    retain.add_argument(
        "cutoff", type=datetime.fromisoformat, help="ISO time, by default in UTC"
    )
    retain.add_argument(
        "--snapshot", help="take the platform's tables from this snapshot root"
    )
    retain.add_argument(
        "--zone", default=LOCAL_ZONE, help="zone of the requests' typed times"
    )
    retain.add_argument(
        "--window-minutes", type=int, default=DEFAULT_RULES.window_minutes
    )
    retain.set_defaults(run=_apply_retention)

    expirable = subparsers.add_parser(
        "expirable", help="list versions that are no longer needed"
    )
    expirable.add_argument("root", help="a snapshot root or a stored table")
    expirable.set_defaults(run=_list_expirable_paths)
    return parser


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if is_connection_string(args.tables):
        tables = Database.from_settings(args.tables, os.environ).tables(spark)
    else:
        tables = Tables.load(spark, args.tables)
    if not args.snapshot:
        return tables
    snapshot = open_snapshot(spark, args.snapshot)
    return tables.replace(**{name: snapshot[name] for name in PLATFORM_TABLES})


def _build_resolver(spark: SparkSession, args: argparse.Namespace) -> Resolver | None:
    if not args.lookups:
        if args.geo_cache:
            raise ValueError("--geo-cache needs --provider-urls or --lookups")
        return (
            make_network_file_resolver(args.network_file) if args.network_file else None
        )
    providers = (
        calling(lookup, CallLimits(args.calls_at_once)) for lookup in args.lookups
    )
    resolver = fetched_answers(*providers, f"{args.root}/answers")
    if args.geo_cache:
        return make_cached_resolver(resolver, geo_cache(spark, args.geo_cache))
    return resolver


def _build_audit_options(spark: SparkSession, args: argparse.Namespace) -> AuditOptions:
    return AuditOptions(
        zone=args.zone,
        rules=MatchRules(args.window_minutes, args.strict_url),
        dedupe=args.dedupe,
        resolver=_build_resolver(spark, args),
        rows_per_part=args.rows_per_part,
        extract_format=args.format,
    )


def _audit_login(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    request_args = args.username, args.start, args.end
    options = _build_audit_options(spark, args)
    if is_connection_string(args.tables) and not args.snapshot:
        database = Database.from_settings(args.tables, os.environ)
        tables = audit.tables_for_audit(spark, database, *request_args, options)
    else:
        tables = _load_tables(spark, args)
    if not args.case_files:
        return audit.audit_login(tables, *request_args, args.root, args.name, options)
    audit.check_arguments(spark, *request_args, options.zone)
    request = create_single_request(spark, *request_args, args.name)
    files = _export_and_measure_case_files(tables, request, args.root, options)
    return files.select("path", "row_count").orderBy("path")


def _audit_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = _load_tables(spark, args)
    audit_args = (
        tables,
        tables.audit_requests,
        args.root,
        _build_audit_options(spark, args),
    )
    if args.changed_only or args.repair:
        if args.case_files:
            report = deliver_case_files(
                *audit_args, changed_only=True, repair=args.repair
            )
        else:
            report = rerun_audit(*audit_args, repair=args.repair)
        return report.groupBy("kind", "outcome").count().orderBy("kind", "outcome")
    if not args.case_files:
        audit_fn = audit.resume_audit if args.resume else audit.run_audit
        return audit_fn(*audit_args).groupBy("status").count()
    if args.resume:
        raise ValueError(
            "--resume cannot be used with --case-files; try --changed-only"
        )
    return (
        _export_and_measure_case_files(*audit_args)
        .groupBy("kind")
        .agg(*named_exprs(files="count(*)", rows="sum(row_count)"))
    )


def _export_and_measure_case_files(
    tables: Tables, requests: DataFrame, root: str, options: AuditOptions
) -> DataFrame:
    files = deliver_case_files(tables, requests, root, options)
    return measure_case_files(files.select("kind", "path"), root)


def _create_snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = Database.from_settings(args.connection, os.environ, args.slices)
    return profile_tables(write_snapshot(spark, database.tables(spark), args.root))


def _get_verification_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Return the verification ``status`` of each output and case file delivered under ``root``."""
    status_dfs = []
    if audit.progress_table(spark, root).version:
        columns = "status", "kind", "folder AS place", "string(NULL) AS content_of"
        status_dfs.append(audit.verify_exports(spark, root).selectExpr(*columns))
    if get_case_manifest(spark, root).version:
        columns = "status", "kind", "path AS place", "content_of"
        status_dfs.append(verify_case_files(spark, root).selectExpr(*columns))
    if not status_dfs:
        raise FileNotFoundError(f"Nothing has been delivered under {root}")
    return union_all(status_dfs)


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    is_failed = f"status <> '{INTACT}'"
    statuses, failure_count = materialize_with_count(
        _get_verification_statuses(spark, args.root), is_failed
    )
    for row in statuses.where(is_failed).orderBy("place", "kind").toLocalIterator():
        content_note = (
            f", with the content of {row.content_of!r}" if row.content_of else ""
        )
        print(f"{row.status}: {row.kind} in {row.place!r}{content_note}")
    status_counts = statuses.groupBy("status").count().orderBy("status")
    if failure_count:
        status_counts.show()
        raise SystemExit(
            f"{failure_count} findings: the files are not as they were delivered"
        )
    return status_counts


def _apply_retention(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = _load_tables(spark, args)
    options = AuditOptions(zone=args.zone, rules=MatchRules(args.window_minutes))
    counts = retain_log(tables, tables.audit_requests, args.cutoff, args.root, options)
    return counts.orderBy("log_date")


def _list_expirable_paths(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = list_superseded_paths(spark, args.root) + list_superseded_segments(
        spark, args.root
    )
    return spark.createDataFrame(zip(paths), "path string")
