"""Encode IP addresses and CIDR blocks as bit strings.

A bit string is the address family, ``4`` or ``6``, followed by one ``0`` or ``1`` per bit. A block
is encoded as its prefix bits only, so it contains exactly the addresses that start with its string.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    conv,
    get,
    ifnull,
    isnull,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    split,
    transform,
    trim,
    when,
)

from coursetrail.functions.columns import ColumnOrName

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:[.]{_OCTET}){{3}}\z"
_GROUP = f"(?:{_IPV4}|[0-9A-Fa-f]{{1,4}})"
_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,7}})?"
_IPV6 = rf"\A{_GROUPS}(?:::{_GROUPS})?\z"
_IPV4_MAPPED_PREFIX = "0" * 80 + "1" * 16


def parse_address_bits(address: ColumnOrName) -> Column:
    """Parse an IP address into a bit string, or null if invalid. Surrounding spaces are ignored.

    IPv4 requires four decimal octets without leading zeros. IPv6 may use any standard notation,
    but no zone ID. An IPv4-mapped address is treated as the IPv4 address.
    """
    return _add_family_prefix(_to_ipv6_bits(trim(address)))


def parse_cidr_bits(cidr: ColumnOrName) -> Column:
    """Parse a CIDR block into a bit string, or null. No prefix length means a single address."""
    pattern = r"\A([^/]+)(?:/([0-9]{1,3}))?\z"
    address, length_text = (
        regexp_extract(trim(cidr), pattern, group) for group in (1, 2)
    )
    offset = when(address.contains(":"), 0).otherwise(len(_IPV4_MAPPED_PREFIX))
    prefix_len = ifnull(offset + length_text.try_cast("int"), lit(128))
    return when(
        prefix_len <= 128, _add_family_prefix(left(_to_ipv6_bits(address), prefix_len))
    )


def _to_ipv6_bits(address: Column) -> Column:
    """Convert an IP address to its 128 IPv6 bits, using the IPv4-mapped form for IPv4."""

    def expand_zeros(halves: Column) -> Column:
        head, tail = get(halves, 0), get(halves, 1)
        pad_len = 128 - length(head) - length(tail)
        expanded = when(pad_len >= 16, concat(head, repeat(lit("0"), pad_len), tail))
        return expanded.when(isnull(tail) & (length(head) == 128), head)

    def parse_ipv6(ipv6: Column) -> Column:
        halves = transform(split(ipv6, "::"), _groups_to_bits)
        return when(ipv6.rlike(_IPV6), _evaluate_once(halves, expand_zeros))

    return _evaluate_once(
        regexp_replace(address, rf"\A(?={_IPV4})", "::ffff:"), parse_ipv6
    )


def _groups_to_bits(groups: Column) -> Column:
    def extract_bits(pattern: str, base: int, width: int) -> Column:
        numbers = regexp_extract_all(groups, lit(pattern), 0)
        return transform(
            numbers, lambda number: lpad(conv(number, base, 2), width, "0")
        )

    hex_pattern = "(?<![^:])[^:.]++(?![.])"
    decimal_pattern = "[0-9]++(?=[.])|(?<=[.])[0-9]+"
    return concat_ws(
        "", extract_bits(hex_pattern, 16, 16), extract_bits(decimal_pattern, 10, 8)
    )


def _add_family_prefix(bits: Column) -> Column:
    return regexp_replace(concat(lit("6"), bits), rf"\A6{_IPV4_MAPPED_PREFIX}", "4")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return transform(array(value), func)[0]
