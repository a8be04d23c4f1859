"""Lookups configured from a provider's URL template, with no custom code required."""

from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

from coursetrail.geo.fetch import Lookup

IP_PLACEHOLDER = "{ip}"

_SCHEMES = ("https", "http", "file")
_HEADERS = {"Accept": "application/json", "User-Agent": "coursetrail"}


def url_lookup(template: str) -> Lookup:
    """Create a lookup that fetches ``template`` with ``{ip}`` replaced by the address.

    Logged addresses can contain arbitrary text, so they are percent-encoded, not allowed in the
    host, and skipped if they could cause path traversal. HTTP errors are returned as normal
    responses. A ``file:`` URL must point to a mirror of responses mounted on every executor.
    """
    parts = urlsplit(template)
    if (
        parts.scheme not in _SCHEMES
        or IP_PLACEHOLDER not in template
        or IP_PLACEHOLDER in parts.netloc
    ):
        raise ValueError(
            f"A provider needs an http(s) or file URL with {IP_PLACEHOLDER} in it"
        )

    def lookup(ip: str) -> tuple[int | None, str | None]:
        if "/" in ip or not ip.strip("."):
            return None, None
        request = Request(
            template.replace(IP_PLACEHOLDER, quote(ip, safe=":")), headers=_HEADERS
        )
        try:
            response = urlopen(request)
        except HTTPError as error:
            response = error
        with response:
            return response.status or 200, response.read().decode(errors="replace")

    return lookup
