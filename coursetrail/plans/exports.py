"""Export audit files: one folder per request, containing two extracts and a summary.

Outputs are written to ``<root>/folders/folder=<name>/output=<name>-<kind>/``. Regardless of output
size, the row at position ``p`` is in file ``p DIV rows_per_part`` when files are sorted by number.

The task that processes a part also commits its file, so there is no per-folder commit step at the
end of the job. An existing output is replaced by overwriting its part files under the same names.
Spark's dynamic partition overwrite is used only if that would leave stale files behind, or if an
interrupted run was writing the output. It replaces that whole output without affecting the others.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    isnull,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_csv,
    to_json,
    when,
    xxhash64,
)

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.joins import materialize_distinct_keys, union_all
from coursetrail.operators.ranking import first_per_key
from coursetrail.operators.running import total, with_running_aggregates
from coursetrail.plans.options import ROWS_PER_PART
from coursetrail.storage.keyed_table import KeyedTable
from coursetrail.storage.layout import estimate_write_tasks
from coursetrail.storage.part_writer import write_lines, write_parquet
from coursetrail.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from coursetrail.storage.walk import list_files

ACTIVITY = "activity"
SUBMISSIONS = "submissions"
SUMMARY = "summary"
OUTPUT_KINDS = (ACTIVITY, SUBMISSIONS, SUMMARY)

DEFAULT_FORMATS = {ACTIVITY: "csv", SUBMISSIONS: "parquet"}
EXTRACT_SCHEMAS = {
    ACTIVITY: """timestamp_est timestamp_ntz, username string, ip string, country string,
        region string, city string, isp string, user_agent string, http_method string,
        http_status int, session_id string, url string, controller string, action string,
        context_type string, context_id bigint, discussion_topic string,
        conversation_subject string, assignment string, quiz string, course_sis_id string,
        course_name string""",
    SUBMISSIONS: """timestamp_est timestamp_ntz, username string, course_sis_id string,
        course_name string, assignment string, attempt int, workflow_state string,
        submission_type string, score double, graded_at timestamp_ntz, ip_at_submit string,
        country string, region string, city string, isp string, url_at_submit string,
        http_method string, http_status int, controller string, action string, user_agent string,
        log_time timestamp_ntz, match_tier int""",
}

# Standard, lossless CSV: null is written as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

FILE_EXTENSIONS = {"csv": "csv", "parquet": "parquet", "text": "txt"}

# Optional column on owners: whether any files in the output directory are from an interrupted run.
UNRECORDED = "unrecorded"

# Write strategies: write each part file, overwrite the partition, or overwrite with an empty file.
_BY_PART = "by_part"
_SWAPPED = "swapped"
_BLANKED = "blanked"

_MARKDOWN_EXPR = """
    CASE WHEN style IN ('title', 'heading') THEN '**' || text || '**'
         WHEN style = 'item' THEN '- ' || text
         WHEN style = 'detail' THEN '  - ' || text
         WHEN style = 'notice' THEN '  - *' || text || '*'
         ELSE text END"""


class Output(NamedTuple):
    """The rows of one output kind across multiple requests, with their total row count."""

    kind: str
    rows: DataFrame
    row_count: int
    rows_per_part: int = ROWS_PER_PART
    file_format: str | None = None


class _PartitionedOutput(NamedTuple):
    """Rows with ``part`` and ``sort_key``, the columns to write, and per-request parts and counts."""

    rows: DataFrame
    columns: list[str]
    parts: DataFrame
    sizes: DataFrame


def get_latest_request_per_folder(requests: DataFrame) -> DataFrame:
    """Return the latest valid request for each folder, with the on-disk folder name as ``stem``."""
    latest = first_per_key(requests, ["folder"], [desc("request_id")])
    return latest.withColumn("stem", folder_stem("folder"))


def folder_stem(folder: str) -> Column:
    """Convert a folder name to a unique file name that is safe on any file system.

    Safe lowercase names are unchanged. Other names are sanitized and suffixed with a hash of the
    full name, separated by a ``~``, which safe names cannot contain.
    """
    sanitized = substring(regexp_replace(folder, "[^A-Za-z0-9@-]+", "_"), 1, 48)
    digest = substring(sha2(folder, 256), 1, 32)
    is_safe = col(folder).rlike(r"\A[a-z0-9]([a-z0-9._@-]{0,78}[a-z0-9])?\z")
    return when(is_safe, col(folder)).otherwise(concat_ws("~", sanitized, digest))


def folder_path(stem_col: str) -> Column:
    """Return a folder's path relative to the output root."""
    return concat(lit("folders/folder="), stem_col)


def output_path(stem_col: str, kind: str) -> Column:
    """Return the path of one output in a folder, relative to :func:`get_folders_root`."""
    return format_string(f"folder=%1$s/output=%1$s-{kind}", stem_col)


def count_export_rows(owners: DataFrame, output: Output) -> DataFrame:
    """Return an output's ``row_count`` for each folder in ``owners``, including zero counts."""
    row_counts = owners.join(
        output.rows.groupBy("request_id").count(), "request_id", "left"
    )
    return row_counts.selectExpr(
        "folder",
        f"'{output.kind}' AS kind",
        "request_id",
        "ifnull(count, 0) AS row_count",
    )


def fingerprint_exports(owners: DataFrame, output: Output) -> DataFrame:
    """Return the same counts as :func:`count_export_rows`, plus a ``content`` fingerprint.

    The fingerprint combines the file layout with a sum of row hashes, so it is independent of
    partitioning and does not require shuffling a folder's rows into a single task. It detects
    changes but is not tamper-proof.
    """
    if output.kind == SUMMARY:
        file_format = "text"
        hash_cols = ["line_no", "style", "text"]
    else:
        file_format = output.file_format or DEFAULT_FORMATS[output.kind]
        hash_cols = ["at_us", *get_extract_columns(output)]
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = xxhash64(*hash_cols, *map(isnull, hash_cols)).cast("decimal(28, 0)")
    checksums = (
        output.rows.select("request_id", row_hash.alias("row_hash"))
        .groupBy("request_id")
        .agg(*named_exprs(counted="count(*)", summed="sum(row_hash)"))
    )
    return owners.join(checksums, "request_id", "left").selectExpr(
        "folder",
        f"'{output.kind}' AS kind",
        "request_id",
        "ifnull(counted, 0) AS row_count",
        f"concat_ws(':', '{file_format}:{output.rows_per_part}', counted, summed) AS content",
    )


def export(output: Output, owners: DataFrame, root: str) -> None:
    """Write an output to the folders in ``owners``, using its default format if none is set."""
    if output.kind == SUMMARY:
        export_summaries(output, owners, root)
    else:
        export_table(
            output, owners, root, output.file_format or DEFAULT_FORMATS[output.kind]
        )


def export_table(
    output: Output, owners: DataFrame, root: str, file_format: str
) -> None:
    """Write one CSV or Parquet extract per folder, sorted by ascending UTC time ``at_us``."""
    row_counts = _sizes(output)
    if output.row_count > output.rows_per_part:
        row_counts = materialize(row_counts)
    # Derive the part numbers from the row counts to avoid sorting large extracts a second time.
    part_expr = f"explode(sequence(0L, (count - 1) DIV {output.rows_per_part})) AS part"
    parts = row_counts.selectExpr("request_id", part_expr)
    partitioned = _PartitionedOutput(
        order_by_time(output, row_counts),
        get_extract_columns(output),
        parts,
        row_counts,
    )
    _write_output(partitioned, output, owners, root, file_format)


def export_summaries(output: Output, owners: DataFrame, root: str) -> None:
    """Write each folder's report lines as a Markdown document."""
    lines = output.rows.selectExpr(
        "request_id",
        f"(line_no - 1) DIV {output.rows_per_part} AS part",
        "line_no AS sort_key",
        f"{_MARKDOWN_EXPR} AS line",
    )
    parts = lines.select("request_id", "part").distinct()
    _write_output(
        _PartitionedOutput(lines, ["line"], parts, _sizes(output)),
        output,
        owners,
        root,
        "text",
    )


def filter_output_by_owners(
    output: Output, owners: DataFrame, row_count: int
) -> Output:
    """Filter an output to the ``row_count`` rows of ``owners``, to avoid sorting the rest."""
    return output._replace(
        rows=_filter_by_owners(output.rows, owners), row_count=row_count
    )


def order_by_time(output: Output, row_counts: DataFrame | None = None) -> DataFrame:
    """Add each row's UTC time as ``sort_key`` and assign a ``part`` based on its position.

    Positions are computed only for multi-part extracts. ``row_counts`` optionally provides the
    precomputed row ``count`` for each request.
    """
    rows = output.rows
    rows_per_part = output.rows_per_part
    single_part_rows = rows.selectExpr("*", "at_us AS sort_key", "0L AS part")
    if output.row_count <= rows_per_part:
        return single_part_rows
    row_counts = _sizes(output) if row_counts is None else row_counts
    multi_part_ids = materialize_distinct_keys(
        row_counts.where(col("count") > rows_per_part), ["request_id"]
    )
    if multi_part_ids.isEmpty():
        return single_part_rows
    multi_part_rows = with_positions(
        rows.join(multi_part_ids, "request_id", "left_semi")
    ).selectExpr(
        *rows.columns, "at_us AS sort_key", f"position DIV {rows_per_part} AS part"
    )
    return single_part_rows.join(multi_part_ids, "request_id", "left_anti").unionByName(
        multi_part_rows
    )


def with_positions(rows: DataFrame) -> DataFrame:
    """Add a deterministic, zero-based ``position`` within each extract, ordered by UTC time."""
    aggregates = {"position": total("1")}
    sortable_rows = with_tie_breaker(rows)
    return with_running_aggregates(
        sortable_rows, ["request_id"], ["at_us", "tie"], before=aggregates
    ).drop("tie")


def with_tie_breaker(rows: DataFrame) -> DataFrame:
    """Add a ``tie`` hash that deterministically orders rows with the same timestamp."""
    return rows.withColumn("tie", xxhash64(to_json(struct(*rows.columns))))


def get_extract_columns(output: Output) -> list[str]:
    """Return the columns written to an extract's files."""
    return [
        c
        for c in output.rows.columns
        if c not in ("request_id", "submission_id", "at_us")
    ]


def get_folders_root(root: str) -> str:
    """Return the parent directory of all folders under an output root."""
    return f"{root}/folders"


def _sizes(output: Output) -> DataFrame:
    return output.rows.groupBy("request_id").count()


def _write_output(
    partitioned: _PartitionedOutput,
    output: Output,
    owners: DataFrame,
    root: str,
    file_format: str,
) -> None:
    """Write the rows for ``owners``, keeping each part within a single task."""
    places, strategies = _begin_export(
        output, partitioned.sizes, owners, root, file_format
    )
    num_tasks = estimate_write_tasks(owners.sparkSession, output.row_count)
    if _BY_PART in strategies:
        part_rows = _assign_part_paths(
            partitioned, places.where(col("way") == _BY_PART), num_tasks, file_format
        )
        _write_parts(part_rows, partitioned.columns, root, file_format)
    if _SWAPPED in strategies:
        overwrite_targets = places.where(col("way") == _SWAPPED)
        sorted_rows = (
            _filter_by_owners(partitioned.rows, overwrite_targets)
            .join(overwrite_targets, "request_id")
            .repartitionByRange(num_tasks, "folder", "part")
            .sortWithinPartitions("folder", "output", "part", "sort_key")
            .select("folder", "output", *partitioned.columns)
        )
        options = CSV_OPTIONS if file_format == "csv" else {}
        _overwrite_partitions(
            sorted_rows,
            root,
            file_format,
            maxRecordsPerFile=output.rows_per_part,
            **options,
        )
    if _BLANKED in strategies:
        # Dynamic overwrite skips partitions with no rows, so write an empty file to clear them.
        empty_targets = places.where(col("way") == _BLANKED).repartition(
            num_tasks, "folder"
        )
        _overwrite_partitions(
            empty_targets.selectExpr("folder", "output", "string(NULL) AS blank"),
            root,
            "csv",
        )


def _begin_export(
    output: Output,
    row_counts: DataFrame,
    owners: DataFrame,
    root: str,
    file_format: str,
) -> tuple[DataFrame, list[str]]:
    """Mark outputs as started and assign each a write strategy (``way``) and file ``series`` ID."""
    started_table = KeyedTable(
        owners.sparkSession, f"{root}/begun", "output string", ["output"]
    )
    targets = owners.withColumn("place", output_path("stem", output.kind)).selectExpr(
        "request_id",
        "place",
        "stem AS folder",
        f"stem || '-{output.kind}' AS output",
        UNRECORDED if UNRECORDED in owners.columns else f"false AS {UNRECORDED}",
    )
    already_started = started_table.read_matching(targets, ["output"]).withColumn(
        "begun", lit(True)
    )
    places, already_started_count = materialize_with_count(
        targets.join(already_started, "output", "left").fillna({"begun": False}),
        "begun",
    )
    started_table.merge(places.where("NOT begun"))
    places = places.withColumns({"way": lit(_BY_PART), "series": lit(uuid.uuid4().hex)})
    if not already_started_count:
        return places, [_BY_PART]
    places, metrics = materialize_with_metrics(
        _reconcile_existing_files(places, output, row_counts, root, file_format),
        ways="collect_set(way)",
    )
    return places, list(metrics["ways"])


def _reconcile_existing_files(
    places: DataFrame,
    output: Output,
    row_counts: DataFrame,
    root: str,
    file_format: str,
) -> DataFrame:
    """Choose each output's write strategy based on its existing files.

    An output reuses its series ID if all its files belong to that series and will be overwritten.
    """
    file_pattern = rf"r'\Apart-([0-9]{{5,18}})-([0-9a-f]{{32}})\.c000\.{FILE_EXTENSIONS[file_format]}\z'"
    file_stats = (
        list_files(places.where("begun"), get_folders_root(root))
        .selectExpr(
            "place",
            f"try_cast(regexp_extract(name, {file_pattern}, 1) AS bigint) AS part",
            f"regexp_extract(name, {file_pattern}, 2) AS series",
        )
        .groupBy("place")
        .agg(
            *named_exprs(
                last_part="max(part)",
                earlier_series="min(series)",
                one_series="min(series) <> '' AND min(series) = max(series)",
            )
        )
    )
    overwrites_all_parts = (
        f"one_series AND last_part <= (count - 1) DIV {output.rows_per_part}"
    )
    strategy_expr = f"""CASE WHEN one_series IS NULL THEN way
                   WHEN count IS NULL THEN '{_BLANKED}'
                   WHEN {overwrites_all_parts} AND NOT {UNRECORDED} THEN way
                   ELSE '{_SWAPPED}' END AS way"""
    series_expr = "ifnull(earlier_series, series) AS series"
    return (
        places.join(file_stats, "place", "left")
        .join(row_counts, "request_id", "left")
        .selectExpr(
            "request_id", "place", "folder", "output", strategy_expr, series_expr
        )
    )


def _assign_part_paths(
    partitioned: _PartitionedOutput, places: DataFrame, num_tasks: int, file_format: str
) -> DataFrame:
    """Return the rows for the target directories in write order, each with its file ``path``.

    Each path is unioned in as an extra row and shuffled with its part. A join would add another
    shuffle, and adaptive query execution could then split a part across two tasks.
    """
    part_keys = ["request_id", "part"]
    padded_part_expr = "lpad(part, greatest(5, length(part)), '0')"
    file_name_expr = f"'part-' || {padded_part_expr} || '-' || series || '.c000.{FILE_EXTENSIONS[file_format]}'"
    parts = partitioned.parts.join(places, "request_id")
    paths = parts.selectExpr(
        *part_keys, f"'folders/' || place || '/' || {file_name_expr} AS _path"
    )
    ordered_window = Window.partitionBy(*part_keys).orderBy("sort_key")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        union_all([partitioned.rows, paths])
        .repartition(num_tasks, *part_keys)
        .withColumn("path", F.max("_path").over(unbounded_window))
        .where("_path IS NULL AND path IS NOT NULL")
        .sortWithinPartitions(*part_keys, "sort_key")
    )


def _write_parts(
    rows: DataFrame, columns: list[str], root: str, file_format: str
) -> None:
    rows_with_path = rows.select("path", *columns)
    if file_format == "parquet":
        write_parquet(rows_with_path, root)
    elif file_format == "csv":
        line = to_csv(struct(*columns), CSV_OPTIONS)
        write_lines(rows_with_path, line, root, header=",".join(columns) + "\n")
    else:
        write_lines(rows_with_path, col(*columns), root)


def _overwrite_partitions(
    rows: DataFrame, root: str, file_format: str, **options: str | int
) -> None:
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.save(
        get_folders_root(root),
        file_format,
        "overwrite",
        ["folder", "output"],
        **options,
    )


def _filter_by_owners(rows: DataFrame, owners: DataFrame) -> DataFrame:
    return rows.join(
        materialize_distinct_keys(owners, ["request_id"]), "request_id", "left_semi"
    )
