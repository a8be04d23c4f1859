"""Streaming I/O for Office archives: write XML fragments and read back rows and paragraphs."""

import re
import sys
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import IO
from xml.etree.ElementTree import Element, iterparse, parse
from xml.parsers.expat import ParserCreate
from xml.sax.saxutils import unescape
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from coursetrail.casefiles.documents import (
    DOCUMENT_PART,
    BREAK_ELEMENTS,
    WORDPROCESSING_NS,
)
from coursetrail.casefiles.markup import RELATIONSHIPS_NS
from coursetrail.casefiles.workbooks import SPREADSHEET_NS
from coursetrail.storage.task_files import folder_at

# Pickle this module by value, so executors need Arrow but not this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 1000
_CHUNK_BYTES = 1 << 20
_ROW_NUMBER_RE = re.compile('<row r="([0-9]+)"')
_CELL_RE = re.compile('<c r="([A-Z]+)[^>]*>(?:<v>|<is><t[^>]*>)([^<]*)')
_CHARACTER_ESCAPE_RE = re.compile("_x([0-9A-Fa-f]{4})_")
_IN_SHEET = f"{{{SPREADSHEET_NS}}}"
_IN_DOCUMENT = f"{{{WORDPROCESSING_NS}}}"
_BREAK_CHARACTERS = {_IN_DOCUMENT + tag: char for char, tag in BREAK_ELEMENTS.items()}


def sort_fragments_for_write(fragments: DataFrame, num_partitions: int) -> DataFrame:
    """Partition fragments by path, sort by path, member and position, and add member ``size``."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    member_window = (
        Window.partitionBy("path", "member")
        .orderBy("position")
        .rowsBetween(*unbounded_frame)
    )
    return (
        fragments.repartition(num_partitions, "path")
        .withColumn("size", F.sum(octet_length("xml")).over(member_window))
        .sortWithinPartitions("path", "member", "position")
    )


def write_archives(fragments: DataFrame, root: str) -> None:
    """Write an archive to each ``path`` under ``root``, overwriting any existing file.

    The fragments must be partitioned and sorted as by :func:`sort_fragments_for_write`. A member's
    ``size`` may be an upper bound, since it only selects the ZIP64 header for members over 2 GB.

    A file can have only one writer, so a single task streams all its fragments in constant memory.
    Writes are atomic per file, and the same fragments always produce the same bytes.
    """
    folder = folder_at(fragments.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_batches = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        rows = (row for columns in column_batches for row in zip(*columns))
        for path, archive_rows in groupby(rows, itemgetter(0)):
            with folder.creating(path) as stream, ZipFile(stream, "w") as archive:
                for (name, size), member_rows in groupby(
                    archive_rows, itemgetter(1, 2)
                ):
                    entry = ZipInfo(name)
                    entry.compress_type, entry.file_size = ZIP_DEFLATED, int(size)
                    with archive.open(entry, "w") as member:
                        for xml_batch in batched(
                            map(itemgetter(3), member_rows), _ROWS_PER_BATCH
                        ):
                            member.write(b"".join(xml_batch))
            yield pa.record_batch({"path": [path]})

    binary_fragments = fragments.selectExpr(
        "path", "member", "size", "binary(xml) AS xml"
    )
    binary_fragments.mapInArrow(write_partition, "path string").write.save(
        format="noop", mode="append"
    )


def read_workbooks(files: DataFrame, root: str) -> DataFrame:
    """Read all rows, including headers, from the exported workbook at each ``path``.

    Each row has its ``sheet``, a 1-based ``row_no``, and ``cells``, a map from column header to
    stored text for the non-null cells. Timestamps are stored as Excel serial dates.
    """
    fields = {
        "sheet": pa.utf8(),
        "row_no": pa.int32(),
        "cells": pa.map_(pa.utf8(), pa.utf8()),
    }
    return _read_archives(files, root, _iter_sheet_rows, fields)


def read_documents(files: DataFrame, root: str) -> DataFrame:
    """Read every paragraph's ``line_no`` and ``text`` from the exported document at each ``path``."""
    return _read_archives(
        files, root, _iter_paragraphs, {"line_no": pa.int64(), "text": pa.utf8()}
    )


def _read_archives(
    files: DataFrame,
    root: str,
    parse_archive: Callable[[ZipFile], Iterator[tuple]],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    folder = folder_at(files.sparkSession, root)
    row_type = pa.struct({"path": pa.utf8()} | fields)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with folder.open(path) as stream, ZipFile(stream) as archive:
                for rows in batched(
                    ((path, *row) for row in parse_archive(archive)), _ROWS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    paths = files.select("path").repartition(num_partitions, "path")
    return paths.mapInArrow(read_partition, from_arrow_schema(pa.schema(row_type)))


def _iter_sheet_rows(
    archive: ZipFile,
) -> Iterator[tuple[str, int, list[tuple[str, str]]]]:
    relationships = parse(archive.open("xl/_rels/workbook.xml.rels")).getroot()
    members_by_id = {rel.get("Id"): f"xl/{rel.get('Target')}" for rel in relationships}
    for sheet in parse(archive.open("xl/workbook.xml")).iter(f"{_IN_SHEET}sheet"):
        member, header = members_by_id[sheet.get(f"{{{RELATIONSHIPS_NS}}}id")], None
        for row in _iter_row_xml(archive.open(member)):
            cells = _parse_cells(row)
            header = header or dict(cells)
            row_number = int(_ROW_NUMBER_RE.search(row)[1])
            yield sheet.get("name"), row_number, [
                (header[column], text) for column, text in cells
            ]


def _iter_row_xml(member: IO[bytes]) -> Iterator[str]:
    """Yield each row's XML, checking that the sheet is well-formed without building a tree."""
    parser, remainder = ParserCreate(), b""
    while chunk := member.read(_CHUNK_BYTES):
        parser.Parse(chunk)
        *rows, remainder = (remainder + chunk).split(b"</row>")
        yield from map(bytes.decode, rows)
    parser.Parse(b"", True)


def _parse_cells(row: str) -> list[tuple[str, str]]:
    """Return the column letters and text of each cell in a row."""
    cells = _CELL_RE.findall(row)
    if len(cells) != row.count("<c "):
        raise ValueError(
            "A row of the workbook has cells of a form that was not written"
        )
    if "&" in row or "_x" in row:
        return [(column, _unescape_text(text)) for column, text in cells]
    return cells


def _unescape_text(content: str) -> str:
    text = unescape(content, {"&#13;": "\r"})
    return _CHARACTER_ESCAPE_RE.sub(lambda match: chr(int(match[1], 16)), text)


def _iter_paragraphs(archive: ZipFile) -> Iterator[tuple[int, str]]:
    for line_number, paragraph in enumerate(
        _iter_elements(archive.open(DOCUMENT_PART), f"{_IN_DOCUMENT}p"), 1
    ):
        parts = (
            _BREAK_CHARACTERS.get(element.tag, element.text or "")
            for element in paragraph.iter()
        )
        yield line_number, "".join(parts)


def _iter_elements(member: IO[bytes], tag: str) -> Iterator[Element]:
    """Yield elements matching ``tag``, removing each from the tree after use to bound memory."""
    stack = []
    for event, element in iterparse(member, ("start", "end")):
        if event == "start":
            stack.append(element)
        elif stack.pop().tag == tag:
            yield element
            stack[-1].remove(element)
