"""XML helpers shared by the workbook and document builders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    struct,
)

from coursetrail.functions.columns import ColumnOrName

# Namespace and media type prefixes for Office Open XML (ECMA-376).
SCHEMAS_BASE_URI = "http://schemas.openxmlformats.org"
MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-"
RELATIONSHIPS_NS = f"{SCHEMAS_BASE_URI}/officeDocument/2006/relationships"

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
FIRST, LAST = 0, 2**63 - 1

_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F￾￿]"
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def escape_xml(text: ColumnOrName) -> Column:
    """Escape text as XML content. Invalid characters become U+FFFD; all others round-trip."""
    escaped = regexp_replace(make_valid_utf8(text), _INVALID_XML_CHARS, "�")
    for char, entity in _ENTITIES.items():
        escaped = replace(escaped, lit(char), lit(entity))
    return escaped


def joined(*parts: str | Column) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return concat(*(lit(part) if isinstance(part, str) else part for part in parts))


def build_fragment(
    member: str | Column, position: int | Column, *xml: str | Column
) -> Column:
    """Build a struct column holding one fragment of an archive member."""
    return struct(
        lit(member).alias("member"),
        lit(position).cast("bigint").alias("position"),
        joined(*xml).alias("xml"),
    )


def explode_fragments(df: DataFrame, *fragments: Column) -> DataFrame:
    """Explode each input row into one row per fragment, keeping its archive ``path``."""
    return df.select("path", inline(array(*fragments)))


def build_relationship_xml(
    rel_id: str | Column, rel_type: str, target: str | Column
) -> Column:
    """Build the ``Relationship`` element that links one archive member to another."""
    attributes = f'" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="'
    return joined('<Relationship Id="', rel_id, attributes, target, '"/>')


def build_content_type_xml(member: str | Column, content_type: str) -> Column:
    """Build the ``Override`` element that declares an archive member's content type."""
    suffix = f'" ContentType="{MEDIA_TYPE_PREFIX}officedocument.{content_type}+xml"/>'
    return joined('<Override PartName="/', member, suffix)


def package(
    main_part: str,
    content_types: Column,
    relationships: Column,
    members: Mapping[str, str | Column],
) -> list[Column]:
    """Build fragments for ``members`` and the content type and relationship parts, sorted by name."""
    folder, name = main_part.split("/")
    rels_start_tag = (
        f'<Relationships xmlns="{SCHEMAS_BASE_URI}/package/2006/relationships">'
    )
    root_relationship = build_relationship_xml("main", "officeDocument", main_part)
    metadata_members = {
        "[Content_Types].xml": joined(
            f'<Types xmlns="{SCHEMAS_BASE_URI}/package/2006/content-types">',
            f'<Default Extension="rels" ContentType="{MEDIA_TYPE_PREFIX}package.relationships+xml"/>',
            '<Default Extension="xml" ContentType="application/xml"/>',
            content_types,
            "</Types>",
        ),
        "_rels/.rels": joined(rels_start_tag, root_relationship, "</Relationships>"),
        f"{folder}/_rels/{name}.rels": joined(
            rels_start_tag, relationships, "</Relationships>"
        ),
    }
    all_members = {**metadata_members, **members}
    return [
        build_fragment(member, FIRST, XML_DECLARATION, all_members[member])
        for member in sorted(all_members)
    ]
