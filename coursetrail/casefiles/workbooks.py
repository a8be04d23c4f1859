"""Render DataFrames as Excel workbooks.

Strings are stored inline rather than in a shared string table, so each row can be rendered
independently and text is never interpreted as a formula.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import count, product
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    isnotnull,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from coursetrail.casefiles.markup import (
    XML_DECLARATION,
    RELATIONSHIPS_NS,
    SCHEMAS_BASE_URI,
    build_fragment,
    joined,
    build_content_type_xml,
    package,
    build_relationship_xml,
    escape_xml,
)
from coursetrail.functions.columns import quote_identifier
from coursetrail.functions.times import DAY_US, to_micros

SPREADSHEET_NS = f"{SCHEMAS_BASE_URI}/spreadsheetml/2006/main"

# Excel limits: data rows per sheet (excluding the header), and the largest 15-digit integer.
MAX_SHEET_ROWS = 1_048_575
_MAX_EXACT_INTEGER = 999_999_999_999_999

# The Excel serial date of 1970-01-01. Serial dates are only correct from March 1900 onward.
_UNIX_EPOCH_SERIAL = 25_569
_MIN_EXCEL_TIMESTAMP = "TIMESTAMP_NTZ'1900-03-01'"

# Cell format 1 is for timestamps, and format 2 is for the bold header.
_STYLES_XML = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}">'
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts><font><sz val="11"/><name val="Calibri"/></font>'
    '<font><b/><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf xfId="0"/><xf xfId="0" numFmtId="164" applyNumberFormat="1"/>'
    '<xf xfId="0" fontId="1" applyFont="1"/></cellXfs>'
    '<cellStyles><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles></styleSheet>'
)
_SHEET_START = (
    f'{XML_DECLARATION}<worksheet xmlns="{SPREADSHEET_NS}"><sheetViews><sheetView workbookViewId="0">'
    '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/></sheetView>'
    '</sheetViews><sheetFormatPr defaultColWidth="20" defaultRowHeight="15"/><sheetData>'
)
_SHEET_END = "</sheetData></worksheet>"

# Upper bounds in bytes for a text cell's markup, any other cell, and escaping one character.
_TEXT_CELL_BYTES = 75
_OTHER_CELL_BYTES = 100
_ESCAPE_BYTES = 6
_NEEDS_ESCAPE_PATTERN = r"[&<>\x00-\x1F\uFFFD]|_x"


def build_workbook_fragments(
    df: DataFrame,
    columns: Sequence[str],
    sort_columns: Sequence[str],
    title: str,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Build the fragments of one workbook per ``request_id``, ready to write to its ``path``.

    Each workbook contains the given ``columns``, sorted ascending by ``sort_columns``. Represent an
    empty workbook as a single row of nulls. The first sheet is named ``title``. Overflow sheets are
    numbered from 2 and repeat the header. Timestamps and numbers are written as typed cells, except
    for numbers that Excel would round or cannot represent, which are written as text.

    Rows are rendered after sorting, because the XML is several times larger than the raw values.
    """
    fields = [df.schema[name] for name in columns]
    request_window = Window.partitionBy("request_id").orderBy(*sort_columns)
    unbounded_window = request_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_rows = df.withColumn(
        "_bytes", _estimate_max_row_bytes(fields)
    ).withColumns(
        {
            "_position": F.row_number().over(request_window) - 1,
            "_last": F.count("*").over(unbounded_window) - 1,
            "size": F.sum("_bytes").over(unbounded_window),
        }
    )
    paginated_rows = numbered_rows.sortWithinPartitions(
        "request_id", *sort_columns
    ).withColumns(
        {
            "_sheet": expr(f"_position DIV {sheet_rows} + 1"),
            "_row": expr(f"_position % {sheet_rows} + 2"),
        }
    )
    header = _row(
        lit(1),
        (joined(' s="2"', _build_text_cell_xml(lit(field.name))) for field in fields),
    )
    xml = concat_ws(
        "",
        when(col("_row") == 2, joined(_SHEET_START, header)),
        when(
            isnotnull(sort_columns[0]), _row(col("_row"), map(_build_cell_xml, fields))
        ),
        when(expr(f"_row > {sheet_rows} OR _position = _last"), _SHEET_END),
    )
    package_fragments = array(
        *_build_workbook_package(
            expr(f"sequence(1, _last DIV {sheet_rows} + 1)"), title
        )
    )
    fragments = concat(
        when(col("_position") == 0, package_fragments).otherwise(array()),
        array(build_fragment(_sheet(col("_sheet")), col("_row"), col("_xml"))),
    )
    return paginated_rows.withColumn("_xml", xml).select(
        "path", "size", inline(fragments)
    )


def _estimate_max_row_bytes(fields: Sequence[StructField]) -> Column:
    """Return a tight upper bound on the size of a row's XML in bytes."""
    string_columns = [
        quote_identifier(field.name)
        for field in fields
        if isinstance(field.dataType, StringType)
    ]
    row_text = concat_ws(" ", *string_columns)
    markup_bytes = (
        len(string_columns) * _TEXT_CELL_BYTES
        + (len(fields) - len(string_columns) + 1) * _OTHER_CELL_BYTES
    )
    return (
        octet_length(row_text)
        + regexp_count(row_text, lit(_NEEDS_ESCAPE_PATTERN)) * _ESCAPE_BYTES
        + markup_bytes
    )


def _build_workbook_package(sheet_numbers: Column, title: str) -> list[Column]:
    def concat_sheet_entries(build_entry: Callable[[Column], Column]) -> Column:
        return array_join(transform(sheet_numbers, build_entry), "")

    def build_sheet_entry(sheet_number: Column) -> Column:
        name = when(sheet_number == 1, title).otherwise(
            joined(f"{title} ", sheet_number)
        )
        return joined(
            '<sheet name="',
            name,
            '" sheetId="',
            sheet_number,
            '" r:id="s',
            sheet_number,
            '"/>',
        )

    content_types = joined(
        build_content_type_xml("xl/workbook.xml", "spreadsheetml.sheet.main"),
        build_content_type_xml("xl/styles.xml", "spreadsheetml.styles"),
        concat_sheet_entries(
            lambda n: build_content_type_xml(_sheet(n), "spreadsheetml.worksheet")
        ),
    )
    relationships = joined(
        build_relationship_xml("styles", "styles", "styles.xml"),
        concat_sheet_entries(
            lambda n: build_relationship_xml(
                joined("s", n), "worksheet", _sheet(n, folder="")
            )
        ),
    )
    start_tag = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
    views_xml = "<bookViews><workbookView/></bookViews>"
    workbook_xml = joined(
        start_tag,
        views_xml,
        "<sheets>",
        concat_sheet_entries(build_sheet_entry),
        "</sheets></workbook>",
    )
    members = {"xl/workbook.xml": workbook_xml, "xl/styles.xml": _STYLES_XML}
    return package("xl/workbook.xml", content_types, relationships, members)


def _sheet(sheet_number: Column, folder: str = "xl/") -> Column:
    return joined(f"{folder}worksheets/sheet", sheet_number, ".xml")


def _row(row_number: Column, cells: Iterable[Column]) -> Column:
    """Build a row's XML, omitting null cells. Each input cell starts after its ``r`` attribute."""
    column_letters = (
        "".join(letters)
        for length in count(1)
        for letters in product(ascii_uppercase, repeat=length)
    )
    cell_elements = (
        joined(f'<c r="{column}', row_number, '"', cell, "</c>")
        for column, cell in zip(column_letters, cells)
    )
    return joined('<row r="', row_number, '">', concat_ws("", *cell_elements), "</row>")


def _build_cell_xml(field: StructField) -> Column:
    value = col(quote_identifier(field.name))
    if isinstance(field.dataType, TimestampNTZType):
        serial_date_xml = joined(
            ' s="1"><v>', to_micros(value) / DAY_US + _UNIX_EPOCH_SERIAL, "</v>"
        )
        iso_date_xml = joined(
            ' s="1" t="d"><v>', translate(value.cast("string"), " ", "T"), "</v>"
        )
        return when(value >= expr(_MIN_EXCEL_TIMESTAMP), serial_date_xml).otherwise(
            iso_date_xml
        )
    if isinstance(field.dataType, IntegralType):
        is_number = value.between(-_MAX_EXACT_INTEGER, _MAX_EXACT_INTEGER)
    elif isinstance(field.dataType, DoubleType):
        is_number = F.abs(value) < float("inf")
    else:
        return _build_text_cell_xml(value.cast("string"))
    return when(is_number, joined("><v>", value, "</v>")).otherwise(
        _build_text_cell_xml(value.cast("string"))
    )


def _build_text_cell_xml(text: Column) -> Column:
    """Build an inline string cell.

    Excel decodes text like ``_x0041_`` as a character code, so its leading underscore is escaped.
    """
    content = regexp_replace(escape_xml(text), r"_(?=x\p{XDigit}{4}_)", "_x005F_")
    return joined(' t="inlineStr"><is><t xml:space="preserve">', content, "</t></is>")
