"""Test the cost of geolocation lookups and which are retried after a failure. Providers are fake."""

import io
import os
import signal
from collections import Counter
from pathlib import Path
from urllib.error import HTTPError

import pytest

from coursetrail.geo import urls
from coursetrail.geo.urls import url_lookup


def numbered(spark, count: int):
    return spark.range(count).selectExpr("lpad(id, 4, '0') AS ip")


def read_call_counts(folder: Path, name: str) -> Counter:
    return Counter(map(int, (folder / name).read_text().split()))


def expected_calls(count: int) -> Counter:
    primary = [(f"{n:04}", "primary", n % 2 == 0) for n in range(count)]
    return Counter(
        primary
        + [(ip, "fallback", False) for ip, _, accepted in primary if not accepted]
    )


def test_url_lookup_encodes_address_and_returns_error_status(monkeypatch):
    def raise_rate_limit_error(request):
        raise HTTPError(
            request.full_url, 429, "", {}, io.BytesIO(request.full_url.encode())
        )

    monkeypatch.setattr(urls, "urlopen", raise_rate_limit_error)
    lookup = url_lookup("https://geo.example/{ip}/json?fields=all")
    assert lookup("2001:db8::1") == (
        429,
        "https://geo.example/2001:db8::1/json?fields=all",
    )
    assert lookup("a?b#c d") == (
        429,
        "https://geo.example/a%3Fb%23c%20d/json?fields=all",
    )
    assert lookup("..") == lookup("../admin") == (None, None)


@pytest.mark.parametrize(
    "url", ["https://geo.example/", "geo.example/{ip}", "http://{ip}/json"]
)
def test_rejects_invalid_provider_url(url):
    with pytest.raises(ValueError, match="URL"):
        url_lookup(url)
