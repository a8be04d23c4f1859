"""Strict parsing of a single JSON object, and extraction of its values as raw text."""

import uuid

_SENTINEL = uuid.uuid4().hex
# Matches a key with its colon, a string, a bracket, a comma, or any text between those tokens.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[\[\]{},]|[^"\[\]{},]++'


def json_object_sql(json_text: str, schema: str) -> str:
    """Build SQL that parses exactly one JSON object with the DDL ``schema``, or else returns null.

    Spark's JSON functions ignore trailing content after the first value. To detect it, the input
    is parsed as the first of two array elements. The second holds a random sentinel, ``_seal``,
    which the input cannot forge, and is reached only if there is no trailing content. A field of
    the wrong type is null.
    """
    parsed = f"""from_json(concat('[', {json_text}, ',{{"_seal":"{_SENTINEL}"}}]'),
                           'array<struct<_seal string, {schema}>>',
                           map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    is_single_object = f"size(p) = 2 AND p[1]._seal = '{_SENTINEL}'"
    return f"transform(array({parsed}), p -> if({is_single_object}, p[0], NULL))[0]"


def raw_value_sql(parsed: str, json_text: str, path: str) -> str:
    """Build SQL that returns ``parsed`` for a JSON string, and the raw JSON text for other types.

    Spark re-serializes numbers, arrays and objects read as strings: ``[1.50]`` becomes ``[1.5]``.
    Only a value that starts like one of those is re-extracted from the well-formed ``json_text``,
    following the key array ``path``. Spark quotes a number that overflows a double.
    """
    raw = f"aggregate({path}, {json_text}, (object, name) -> {_member_sql('object', 'name')})"
    original = f"""transform(array({raw}), raw -> if(startswith(raw, '"'), {parsed}, raw))[0]"""
    return (
        f"""if(contains('-0123456789[{{"', left({parsed}, 1)), {original}, {parsed})"""
    )


def _member_sql(json_text: str, key: str) -> str:
    """Build SQL for the raw value of ``key`` in a JSON object, taking the last of duplicate keys.

    A single pass over the tokens tracks nesting depth, so keys inside nested values or strings are
    not mistaken for top-level keys. A value starts after its key and ends at the next comma or
    closing brace at the same depth.
    """
    is_key = f"endswith(t, ':') AND json_object_keys('{{' || t || '0}}')[0] = {key}"
    next_state = f"""named_struct(
        'at', s.at + length(t),
        'depth', s.depth + int(t IN ('{{', '[')) - int(t IN ('}}', ']')),
        'start', if(s.depth = 1 AND {is_key}, s.at + length(t), s.start),
        'end', if(s.depth = 1 AND s.end < s.start AND t IN (',', '}}'), s.at, s.end))"""
    return rf"""aggregate(regexp_extract_all({json_text}, r'{_TOKEN_PATTERN}', 0),
                          named_struct('at', 0, 'depth', 0, 'start', 0, 'end', 0),
                          (s, t) -> {next_state},
                          s -> btrim(substr({json_text}, s.start + 1, s.end - s.start), ' \t\r\n'))"""
