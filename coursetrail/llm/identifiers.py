"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
IDENTIFIER_PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PREFILTER_RE = re.compile(IDENTIFIER_PREFILTER_PATTERN)


class Span(NamedTuple):
    """A labelled text span with end-exclusive offsets in code points."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Find identifiers in linear time, sorted by start offset and then ``IDENTIFIER_KINDS`` order.

    Matches of one kind are leftmost and non-overlapping. A match that fails validation is dropped,
    and its substrings are not retried.
    """
    if not _PREFILTER_RE.search(text):
        return []
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_valid_ipv4),
        ("card", _CARD_RE, _is_valid_card),
        ("phone", _PHONE_RE, _is_valid_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching domains first to avoid quadratic local-part scans of long words."""
    min_start = 0
    for domain_match in _DOMAIN_RE.finditer(text):
        at_index, end = domain_match.span()
        start = min_start + len(text[min_start:at_index].rstrip(_LOCAL_PART_CHARS))
        if start < at_index:
            yield Span("email", start, end)
        min_start = end if start < at_index else at_index


def _is_valid_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 12 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
