"""Export case files for audit requests.

Each folder's files are written to ``<root>/cases/<folder>/`` as ``<name>-activity.xlsx``,
``<name>-submissions.xlsx`` and ``<name>-summary.docx``. They are meant for human readers, and each
is written by a single task. For extracts of many millions of rows, use ``run_audit``, which writes
part files in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    expr,
    format_string,
    ifnull,
    left,
    lit,
    octet_length,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from coursetrail.casefiles.archives import (
    sort_fragments_for_write,
    read_documents,
    read_workbooks,
    write_archives,
)
from coursetrail.casefiles.documents import build_document_fragments
from coursetrail.casefiles.workbooks import MAX_SHEET_ROWS, build_workbook_fragments
from coursetrail.functions.columns import named_exprs
from coursetrail.operators.joins import hybrid_join, union_all
from coursetrail.plans import exports
from coursetrail.plans.delivery import prepare_outputs
from coursetrail.plans.exports import (
    ACTIVITY,
    EXTRACT_SCHEMAS,
    OUTPUT_KINDS,
    SUBMISSIONS,
    SUMMARY,
    Output,
)
from coursetrail.plans.options import DEFAULT_OPTIONS, AuditOptions
from coursetrail.plans.requests import get_valid_requests
from coursetrail.sources.tables import Tables
from coursetrail.storage.layout import estimate_write_tasks
from coursetrail.storage.scratch import discarding_intermediates, materialize

CASES_DIR = "cases"

# Characters that are invalid in file names on some file systems, plus the escape character (%).
_INVALID_FILENAME_CHARS = r'[\x00-\x1F\x7F"%*:<>?\\|]'
_NAME_BYTES, _SHORTENED_CHARACTERS = 230, 50


def export_case_files(
    tables: Tables,
    requests: DataFrame,
    root: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write each folder's three files, even if empty, and return the :func:`case_files` listing.

    Invalid requests are skipped, and only the latest request per folder is exported. Existing files
    with the same names are overwritten, and nothing else under ``root`` is modified.
    """
    spark = requests.sparkSession
    with discarding_intermediates(spark) as retain:
        latest_requests = materialize(
            exports.get_latest_request_per_folder(
                get_valid_requests(requests, options.zone)
            )
        )
        files = retain(materialize(case_files(latest_requests)))
        write_case_files(
            prepare_outputs(tables, latest_requests, OUTPUT_KINDS, options),
            files,
            root,
            sheet_rows,
        )
    return files


def write_case_files(
    outputs: list[Output], files: DataFrame, root: str, sheet_rows: int = MAX_SHEET_ROWS
) -> None:
    """Write a subset of :func:`case_files`. ``outputs`` must contain exactly those files' rows."""
    num_partitions = estimate_write_tasks(
        files.sparkSession, sum(output.row_count for output in outputs)
    )
    for output in outputs:
        write_archives(
            _build_output_fragments(output, files, num_partitions, sheet_rows), root
        )


def case_files(latest_requests: DataFrame) -> DataFrame:
    """List each planned file's ``folder``, ``kind``, ``request_id``, ``file_name`` and ``path``.

    A file is named after the last component of its folder. ``path`` is relative to the root and
    uses the same sanitized folder as other audit outputs. In ``path``, characters that may be
    invalid in a file name are percent-encoded, and names too long for a file system are truncated.
    """
    base_name = ifnull(
        expr("try_element_at(array_remove(split(folder, '/'), ''), -1)"), lit("")
    )
    suffix = expr(f"'-' || kind || if(kind = '{SUMMARY}', '.docx', '.xlsx')")
    return latest_requests.withColumn("kind", explode(lit(list(OUTPUT_KINDS)))).select(
        "folder",
        "kind",
        "request_id",
        concat(base_name, suffix).alias("file_name"),
        format_string(
            f"{CASES_DIR}/%s/%s%s", "stem", _sanitize_path_component(base_name), suffix
        ).alias("path"),
    )


def measure_case_files(files: DataFrame, root: str) -> DataFrame:
    """Read back each file listed by :func:`case_files` and compute its content metrics.

    ``row_count`` counts data rows (excluding headers) or paragraphs. ``filled_values`` counts
    non-empty cells or paragraphs. ``characters`` is the total length of string columns or paragraphs.
    """
    paragraphs = read_documents(files.where(col("kind") == SUMMARY), root)
    row_metrics = [
        paragraphs.selectExpr(
            "path", "int(text <> '') AS filled", "length(text) AS length"
        )
    ]
    for kind in (ACTIVITY, SUBMISSIONS):
        schema = StructType.fromDDL(EXTRACT_SCHEMAS[kind])
        text_exprs = (
            f"cells['{field.name}']"
            for field in schema
            if field.dataType == StringType()
        )
        data_rows = read_workbooks(files.where(col("kind") == kind), root).where(
            "row_no > 1"
        )
        filled_sql = "size(array_remove(map_values(cells), '')) AS filled"
        length_sql = f"length(concat_ws('', {', '.join(text_exprs)})) AS length"
        row_metrics.append(data_rows.selectExpr("path", filled_sql, length_sql))
    agg_exprs = {
        "row_count": "count(*)",
        "filled_values": "sum(filled)",
        "characters": "sum(length)",
    }
    file_metrics = union_all(row_metrics).groupBy("path").agg(*named_exprs(**agg_exprs))
    return (
        files.join(file_metrics, "path", "left")
        .fillna(0, list(agg_exprs))
        .select(*files.columns, *agg_exprs)
    )


def _build_output_fragments(
    output: Output, files: DataFrame, num_partitions: int, sheet_rows: int
) -> DataFrame:
    output_files = files.where(col("kind") == output.kind).select(
        "folder", "request_id", "path"
    )
    if output.kind == SUMMARY:
        lines = hybrid_join(output.rows, output_files, "request_id")
        return sort_fragments_for_write(
            build_document_fragments(output_files, lines), num_partitions
        )
    workbook_paths = (
        output_files.drop("folder")
        .repartition(num_partitions, "request_id")
        .hint("shuffle_hash")
    )
    rows = exports.with_tie_breaker(output.rows).repartition(
        num_partitions, "request_id"
    )
    rows_with_path = workbook_paths.join(rows, "request_id", "left")
    columns = exports.get_extract_columns(output)
    title = output.kind.capitalize()
    return build_workbook_fragments(
        rows_with_path, columns, ["at_us", "tie"], title, sheet_rows
    )


def _sanitize_path_component(name: Column) -> Column:
    def percent_encode(text: Column) -> Column:
        def encode_char(char: Column) -> Column:
            escape_sequence = format_string("%%%02X", F.ascii(char))
            return when(char.rlike(_INVALID_FILENAME_CHARS), escape_sequence).otherwise(
                char
            )

        return array_join(transform(split(text, ""), encode_char), "")

    is_within_limit = octet_length(percent_encode(name)) <= _NAME_BYTES
    return percent_encode(
        when(is_within_limit, name).otherwise(left(name, lit(_SHORTENED_CHARACTERS)))
    )
