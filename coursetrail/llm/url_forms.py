"""Canonicalize URLs so that equivalent forms of an address cannot bypass a rule."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    contains,
    ifnull,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from coursetrail.functions.columns import ColumnOrName
from coursetrail.llm.url_rules import ascii_lower

_URL_PARTS_PATTERN = r"(?s)\A(.*?://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)([^#]*)"

# Percent-encoded unreserved characters (ASCII letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)\A%(?:2[de]|3[0-9]|[46][1-9a-f]|5[0-9af]|7[0-9ae])"


def canonicalize_url(url: ColumnOrName) -> Column:
    """Return the canonical form of a URL.

    The user name, port, fragment and trailing dots of the host are removed, and percent-encoded
    unreserved characters are decoded. ASCII letters in the scheme and host are lower-cased. The
    resulting path starts with ``/`` and has no repeated slashes or ``.`` and ``..`` segments. A URL
    that is null or has no ``://`` is returned unchanged.
    """
    scheme, host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    host = rtrim(_decode_unreserved(regexp_replace(host, r":[0-9]*\z", "")), lit("."))
    parts = (
        ascii_lower(concat(scheme, host)),
        _remove_dot_segments(_decode_unreserved(path)),
        _decode_unreserved(query),
    )
    return ifnull(when(contains(url, lit("://")), concat(*parts)), url)


def _decode_unreserved(text: Column) -> Column:
    def decode_leading_escape(chunk: Column) -> Column:
        decoded = concat(
            unhex(chunk.substr(2, 2)).cast("string"), substr(chunk, lit(4))
        )
        return when(chunk.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded).otherwise(chunk)

    return array_join(transform(split(text, "(?=%)"), decode_leading_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments and collapse repeated slashes.

    Segments are folded right to left, with each ``..`` skipping the next regular segment. The fold
    runs only for the few paths that contain dot segments.
    """

    def merge_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", acc.withField("owed", acc["owed"] + 1))
            .when(acc["owed"] > 0, acc.withField("owed", acc["owed"] - 1))
            .otherwise(acc.withField("tail", concat(lit("/"), segment, acc["tail"])))
        )

    trailing_slash = when(path.rlike(r"/[.]{0,2}\z"), "/").otherwise("")
    initial_acc = struct(lit(0).alias("owed"), trailing_slash.alias("tail"))
    resolved_path = aggregate(reverse(split(path, "/")), initial_acc, merge_segment)[
        "tail"
    ]
    collapsed_path = regexp_replace(concat(lit("/"), path), "/+", "/")
    return when(path.rlike(r"/[.]{1,2}(?:/|\z)"), resolved_path).otherwise(
        collapsed_path
    )
