"""Numbered version directories with atomic commits.

A writer stages data in a new directory and then adds a commit marker. Readers see only committed
directories, so an interrupted job leaves the table unchanged, and nothing has to be overwritten,
renamed or deleted. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from coursetrail.storage import files

FULL, CHANGES = "full", "changes"

_COMMIT_MARKER = "_COMPLETE"
_VERSION_DIR_PATTERN = re.compile(rf"v(\d+)-({FULL}|{CHANGES})-[0-9a-f]+")


class Version(NamedTuple):
    """A committed version: either a ``FULL`` snapshot or the ``CHANGES`` since the previous one."""

    number: int
    content: str
    path: str


def iter_versions_desc(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield the committed versions under ``root``, newest first."""
    for name in reversed(files.children(spark, root)):
        match = _VERSION_DIR_PATTERN.fullmatch(name)
        if match and files.exists(spark, f"{root}/{name}/{_COMMIT_MARKER}"):
            yield Version(int(match.group(1)), match.group(2), f"{root}/{name}")


def get_latest_version_number(spark: SparkSession, root: str) -> int:
    """Return the latest committed version number, or 0 if there is none."""
    return next((version.number for version in iter_versions_desc(spark, root)), 0)


def list_superseded_paths(spark: SparkSession, root: str) -> list[str]:
    """List directories older than the latest full snapshot, for a retention job to expire.

    Readers that started earlier may still be using them.
    """
    committed = iter_versions_desc(spark, root)
    snapshot_version = next(
        (version.number for version in committed if version.content == FULL), 0
    )
    matches = filter(
        None, map(_VERSION_DIR_PATTERN.fullmatch, files.children(spark, root))
    )
    return [
        f"{root}/{match.group()}"
        for match in matches
        if int(match.group(1)) < snapshot_version
    ]


def new_staging_path(root: str, version: int, content_type: str) -> str:
    """Return a unique staging path for a version. Readers ignore it until it is committed."""
    return f"{root}/v{version:010d}-{content_type}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, path: str) -> None:
    """Commit a fully written version, making it visible to readers."""
    files.touch(spark, f"{path}/{_COMMIT_MARKER}")
