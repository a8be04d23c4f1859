"""Render summary report lines as Word documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    lit,
    replace,
    try_element_at,
)

from coursetrail.casefiles.markup import (
    XML_DECLARATION,
    FIRST,
    LAST,
    SCHEMAS_BASE_URI,
    build_fragment,
    explode_fragments,
    joined,
    build_content_type_xml,
    package,
    build_relationship_xml,
    escape_xml,
)
from coursetrail.operators.joins import union_all

WORDPROCESSING_NS = f"{SCHEMAS_BASE_URI}/wordprocessingml/2006/main"
DOCUMENT_PART = "word/document.xml"

# Characters that Word stores as dedicated XML elements.
BREAK_ELEMENTS = {"\t": "tab", "\n": "br", "\r": "cr"}

_EMPHASIS_BY_STYLE = {"title": "<w:b/>", "heading": "<w:b/>", "notice": "<w:i/>"}
_BULLET_LEVELS = {"item": "0", "detail": "1", "notice": "1"}
_BULLET_LEVELS_XML = "".join(
    f'<w:lvl w:ilvl="{level}"><w:numFmt w:val="bullet"/><w:lvlText w:val="{symbol}"/>'
    f'<w:pPr><w:ind w:left="{360 * (level + 1)}" w:hanging="360"/></w:pPr></w:lvl>'
    for level, symbol in enumerate("•◦")
)
_NUMBERING_XML = (
    f'<w:numbering xmlns:w="{WORDPROCESSING_NS}">'
    f'<w:abstractNum w:abstractNumId="0">{_BULLET_LEVELS_XML}</w:abstractNum>'
    '<w:num w:numId="1"><w:abstractNumId w:val="0"/></w:num></w:numbering>'
)


def build_document_fragments(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Build document fragments for each ``path`` in ``files``, with one paragraph per line.

    ``lines`` has the columns ``path``, ``line_no`` (1-based), ``style`` and ``text``. The title and
    headings are bold, items and their details form a two-level bullet list, and notices are italic.
    """
    bullet_parts = (
        '<w:pPr><w:numPr><w:ilvl w:val="',
        _lookup_by_style(_BULLET_LEVELS),
        '"/><w:numId w:val="1"/>',
    )
    paragraph = concat_ws(
        "",
        lit("<w:p>"),
        joined(*bullet_parts, "</w:numPr></w:pPr>"),
        lit("<w:r>"),
        joined("<w:rPr>", _lookup_by_style(_EMPHASIS_BY_STYLE), "</w:rPr>"),
        _encode_breaks(escape_xml("text")),
        lit("</w:r></w:p>"),
    )
    wrapper_fragments = explode_fragments(
        files,
        build_fragment(
            DOCUMENT_PART,
            FIRST,
            XML_DECLARATION,
            f'<w:document xmlns:w="{WORDPROCESSING_NS}"><w:body>',
        ),
        build_fragment(DOCUMENT_PART, LAST, "</w:body></w:document>"),
    )
    content_types = joined(
        build_content_type_xml(DOCUMENT_PART, "wordprocessingml.document.main"),
        build_content_type_xml("word/numbering.xml", "wordprocessingml.numbering"),
    )
    relationships = build_relationship_xml("numbering", "numbering", "numbering.xml")
    package_fragments = explode_fragments(
        files,
        *package(
            DOCUMENT_PART,
            content_types,
            relationships,
            {"word/numbering.xml": _NUMBERING_XML},
        ),
    )
    return union_all(
        [
            package_fragments,
            wrapper_fragments,
            explode_fragments(
                lines, build_fragment(DOCUMENT_PART, col("line_no"), paragraph)
            ),
        ]
    )


def _lookup_by_style(values_by_style: dict[str, str]) -> Column:
    map_args = (lit(item) for pair in values_by_style.items() for item in pair)
    return try_element_at(create_map(*map_args), "style")


def _encode_breaks(content: Column) -> Column:
    start_tag = '<w:t xml:space="preserve">'
    for char, tag in BREAK_ELEMENTS.items():
        replacement = lit(f"</w:t><w:{tag}/>{start_tag}")
        content = replace(content, escape_xml(lit(char)), replacement)
    return joined(start_tag, content, "</w:t>")
