"""Tests for CIDR-based IP geolocation, checked against ``ipaddress``. Locations are synthetic."""

import csv
import ipaddress
import random

import pytest

from coursetrail import cli
from coursetrail.geo.networks import locate_from_network_file
from tests.support.rows import log_row, make_sample_tables

HEADER = ["network", "country", "region", "city", "isp"]
EDGE_CASE_IPS = [
    *(
        "::",
        "::1",
        "1::",
        " 10.0.0.1 ",
        "::ffff:10.0.0.1",
        "0:0:0:0:0:FFFF:a00:1",
        "::10.0.0.1",
    ),
    *(
        "1:2:3:4:5:6:7::",
        "1:2:3:4:5:6:10.0.0.1",
        "0.0.0.0",
        "255.255.255.255",
        "64:ff9b::1.2.3.4",
    ),
    *(
        "10.0.0.01",
        "10.0.0.256",
        "10.0.0",
        "10.0.0.1.",
        "\t10.0.0.1",
        "10.0.0.1\n",
        "١.2.3.4",
        " ",
    ),
    *(
        ":::",
        "1::2::3",
        ":1",
        "1:",
        "12345::",
        "fe80::1%eth0",
        "1:2:3:4:5:6:7",
        "1.2.3.4::",
        "1",
    ),
    *(
        "1:2:3:4::5:6:7:8",
        "1:2:3:4:5:6:7:8:9",
        "1:2:3:4:5:6:7:1.2.3.4",
        "10.0.0.1/8",
        "1:" * 9000,
    ),
]


def parsed(ip_string: str):
    """Parse an IP address, unwrapping IPv4-mapped addresses. Return None if it is invalid."""
    try:
        address = ipaddress.ip_address(ip_string.strip(" ").replace("%", "?"))
    except ValueError:
        return None
    return getattr(address, "ipv4_mapped", None) or address


def reference_location(ip_string: str, locations: dict) -> tuple:
    """Return the expected row by brute-force longest-prefix match on a network-to-location map."""
    address = parsed(ip_string)
    matches = [
        network for network in locations if address is not None and address in network
    ]
    if not matches:
        return ip_string, "invalid" if address is None else "unlisted", *[None] * 5
    longest_match = max(matches, key=lambda network: network.prefixlen)
    return ip_string, "located", longest_match.prefixlen, *locations[longest_match]


def network_file(directory, rows, header=HEADER) -> str:
    with (directory / "blocks.csv").open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n").writerows(
            [header, *rows]
        )
    return str(directory / "blocks.csv")


def located(spark, ip_strings, path: str) -> list[tuple]:
    ips_df = spark.createDataFrame(zip(ip_strings), "remote_ip string").coalesce(2)
    return sorted(locate_from_network_file(ips_df, path).collect())


@pytest.mark.parametrize("shuffled", [False, True])
def test_uses_longest_prefix_match_for_any_ip_notation(
    spark, tmp_path, request, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(1)
    addresses = [
        base_ip + rng.getrandbits(rng.randint(0, base_ip.max_prefixlen - 3))
        for base_ip in map(ipaddress.ip_address, ["10.0.0.0", "2001:db8::"] * 150)
    ]
    prefixes = [
        (address, rng.randint(8, address.max_prefixlen)) for address in addresses[:150]
    ]
    networks = [ipaddress.ip_network(prefix, strict=False) for prefix in prefixes]
    networks.append(ipaddress.ip_network("::/0"))
    locations = {
        network: (f"X{n}", None, "", 'a,"b"\n') for n, network in enumerate(networks)
    }
    path = network_file(
        tmp_path, [(str(network), *location) for network, location in locations.items()]
    )
    ip_strings = {
        *EDGE_CASE_IPS,
        *map(str, addresses),
        *(address.exploded.upper() for address in addresses),
    }
    expected = sorted(
        reference_location(ip_string, locations) for ip_string in ip_strings
    )
    assert located(spark, [*ip_strings, *ip_strings, "", None], path) == expected


def test_accepts_ipv4_mapped_unaligned_prefixless_and_duplicate_networks(
    spark, tmp_path
):
    networks = [
        ("::ffff:10.1.0.0/112", "XA"),
        ("10.2.3.4/16", "XB"),
        ("10.3.0.1", "XC"),
    ]
    networks += [("10.2.0.0/16", "XZ"), ("0.0.0.0/0", None)]
    path = network_file(
        tmp_path, [(*network, None, None, None) for network in networks]
    )
    result = located(
        spark, ["10.1.9.9", "10.2.0.0", "10.3.0.1", "10.3.0.2", "::1"], path
    )
    assert [row[1:4] for row in result] == [
        ("located", 16, "XA"),
        ("located", 16, "XB"),
        ("located", 32, "XC"),
        ("located", 0, None),
        ("unlisted", None, None),
    ]


@pytest.mark.parametrize("network", ["10.0.0.0/33", "10.0/8", None])
def test_rejects_invalid_cidr(spark, tmp_path, network):
    path = network_file(tmp_path, [(network, "XA", "", "", "")])
    with pytest.raises(ValueError, match="CIDR"):
        located(spark, ["10.0.0.1"], path)


def test_empty_network_file_returns_unlisted(spark, tmp_path):
    assert located(spark, ["::1"], network_file(tmp_path, []))[0].status == "unlisted"


def test_audit_uses_locations_from_network_file(spark, tmp_path):
    make_sample_tables(
        spark, tmp_path / "tables", web_logs=[log_row(1, remote_ip="192.0.2.1")]
    )
    path = network_file(tmp_path, [("192.0.2.0/24", "XA", "North", "Bree", "Net")])
    args = [
        str(tmp_path / "tables"),
        str(tmp_path / "out"),
        "ana",
        "2025-08-26",
        "2025-12-01",
    ]
    cli.main(["login", *args, "--network-file", path], spark)
    (extract_path,) = (tmp_path / "out").rglob("*.csv")
    assert "192.0.2.1,XA,North,Bree,Net" in extract_path.read_text()
