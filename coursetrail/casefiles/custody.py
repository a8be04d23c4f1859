"""Record checksums of exported case files and verify their integrity later.

Files are listed and hashed on the executors. The manifest is a table under the same root, so if
anyone who can modify the files could also modify the manifest, protect it or keep a separate copy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.casefiles.handover import CASES_DIR
from coursetrail.functions.columns import named_exprs
from coursetrail.plans.custody import FOREIGN, INTACT
from coursetrail.storage.keyed_table import KeyedTable
from coursetrail.storage.walk import hash_files, list_files, list_names

_STATUS_SQL = f"""CASE WHEN recorded_digest IS NULL THEN 'unexpected'
                   WHEN found_digest IS NULL THEN 'missing'
                   WHEN found_digest = recorded_digest THEN '{INTACT}'
                   ELSE 'altered' END"""


def get_case_manifest(spark: SparkSession, root: str) -> KeyedTable:
    """Return the manifest of case files under ``root``, with digests and any content fingerprints."""
    schema = """path string, folder string, kind string, request_id bigint, sha256 string,
        content string"""
    return KeyedTable(spark, f"{root}/handed_over", schema, ["path"])


def record_case_files(files: DataFrame, root: str) -> None:
    """Hash the files just written by ``export_case_files`` and upsert them into the manifest.

    No other case files are read. If any file is unreadable, the job fails and nothing is recorded.
    """
    listing = files.selectExpr("path AS place", "'' AS name")
    digests = hash_files(listing, root).selectExpr(
        "place AS path",
        "ifnull(sha256, raise_error('Cannot read ' || place)) AS sha256",
    )
    get_case_manifest(files.sparkSession, root).merge(files.join(digests, "path"))


def verify_case_files(spark: SparkSession, root: str) -> DataFrame:
    """Compare the case files under ``root`` with the manifest, returning a row per file in either.

    The ``status`` is ``intact``, ``altered`` (which includes emptied or unreadable), ``missing`` or
    ``unexpected``. An unexpected file has kind ``other`` and a null folder and request ID.

    ``content_of`` detects one person's file stored under another's name. It holds the other
    manifest path whose digest the file now matches, or null if several paths share that digest,
    as empty workbooks do. This check is read-only and needs no source tables.
    """
    manifest = get_case_manifest(spark, root).read().drop("content")
    recorded_files = manifest.withColumnRenamed("sha256", "recorded_digest")
    paths_by_digest = (
        recorded_files.groupBy(*named_exprs(content="recorded_digest"))
        .agg(*named_exprs(content_of="min(path)", holders="count(*)"))
        .where("holders = 1")
    )
    # Files that need no lookup use their path as the join key, to avoid skew on common digests.
    join_key_sql = (
        "if(status IN ('altered', 'unexpected'), found_digest, path) AS content"
    )
    return (
        recorded_files.join(_hash_files_on_disk(spark, root), "path", "full")
        .selectExpr("*", f"{_STATUS_SQL} AS status")
        .selectExpr("*", join_key_sql)
        .join(paths_by_digest, "content", "left")
        .fillna({"kind": FOREIGN})
        .select(
            *("path", "folder", "kind", "request_id", "status", "content_of"),
            *("recorded_digest", "found_digest"),
        )
    )


def _hash_files_on_disk(spark: SparkSession, root: str) -> DataFrame:
    cases_path = f"{root}/{CASES_DIR}"
    listing = list_files(list_names(spark, cases_path), cases_path, must_exist=True)
    return hash_files(listing, cases_path).selectExpr(
        f"concat_ws('/', '{CASES_DIR}', place, nullif(name, '')) AS path",
        "ifnull(sha256, 'unreadable') AS found_digest",
    )
