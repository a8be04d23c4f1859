"""Resolve raw provider responses to one location per IP, and enrich tables with the result."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, inline

from coursetrail.functions.columns import quote_identifier
from coursetrail.functions.geo_answers import (
    UNRESOLVED,
    parse_fallback_location,
    parse_primary_location,
)
from coursetrail.operators.joins import (
    fits_broadcast_threshold,
    hybrid_join,
    lookup_join,
    salt_hot_keys,
    union_all,
)
from coursetrail.storage.scratch import materialize

# Recognized names for the IP address column, and the location columns inserted after it.
ADDRESS_COLUMNS = ("ip", "remote_ip", "ip_at_submit")
LOCATION_COLUMNS = ("country", "region", "city", "isp")

RESOLVED_SCHEMA = (
    "ip string, source string, country string, region string, city string, isp string"
)

_FALLBACK_RESPONSE_COLUMNS = ("second_status", "second_body")

Resolver = Callable[[DataFrame], DataFrame]
"""Takes distinct addresses in an ``ip`` column and returns one ``RESOLVED_SCHEMA`` row for each."""


def find_address_column(df: DataFrame) -> str | None:
    """Return the first column named in ``ADDRESS_COLUMNS`` (case-insensitive), or ``None``."""
    return next((name for name in df.columns if name.lower() in ADDRESS_COLUMNS), None)


def distinct_ips(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty IPs across the given tables."""
    ips = union_all(
        df.selectExpr(
            f"CAST({quote_identifier(find_address_column(df) or 'ip')} AS string) AS ip"
        )
        for df in tables
    )
    return ips.where("ip <> ''").distinct()


def parse_primary_geo(responses: DataFrame) -> DataFrame:
    """Parse primary responses into ``RESOLVED_SCHEMA``. Rejected ones have a null source."""
    return _unpack_responses(responses, parse_primary_location())


def parse_fallback_geo(responses: DataFrame) -> DataFrame:
    """Parse fallback responses into ``RESOLVED_SCHEMA``. Rejected ones have a null source."""
    return _unpack_responses(responses, parse_fallback_location())


def _unpack_responses(responses: DataFrame, location: Column) -> DataFrame:
    """Flatten ``location`` with a generator so that downstream filters don't re-parse each body."""
    return responses.select("ip", inline(array(location)))


def with_both_locations(
    ips: DataFrame, primary: DataFrame, fallback: DataFrame
) -> DataFrame:
    """Add the ``by_primary`` and ``by_fallback`` structs. Only responses for ``ips`` are parsed."""
    primary_responses, fallback_responses = _disambiguate_response_columns(
        primary, fallback
    )
    joined = ips.join(primary_responses, "ip", "left").join(
        fallback_responses, "ip", "left"
    )
    return joined.select(
        *ips.columns,
        parse_primary_location().alias("by_primary"),
        parse_fallback_location(*_FALLBACK_RESPONSE_COLUMNS).alias("by_fallback"),
    )


def _disambiguate_response_columns(
    primary: DataFrame, fallback: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both response tables, with the fallback columns renamed to avoid collisions."""
    columns = ("ip", "status", "body")
    return primary.select(*columns), fallback.select(*columns).toDF(
        "ip", *_FALLBACK_RESPONSE_COLUMNS
    )


def resolve_geo(ips: DataFrame, primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Resolve each IP to the whole primary record, else the fallback's, else source ``none``."""
    return (
        with_both_locations(ips, primary, fallback)
        .selectExpr("ip", "coalesce(by_primary, by_fallback) AS location")
        .select("ip", "location.*")
        .fillna({"source": UNRESOLVED})
    )


def make_offline_resolver(primary: DataFrame, fallback: DataFrame) -> Resolver:
    """Create a resolver that reads from response tables and makes no API calls."""
    return lambda ips: resolve_geo(ips, primary, fallback)


def build_location_lookup(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Build a lookup table of :func:`resolve_geo` rows for every IP with an accepted response.

    Joining to this table avoids an extra scan of the logs to collect their distinct IPs.
    A fallback response is parsed only when the primary one is rejected.
    """
    responses = union_all(_disambiguate_response_columns(primary, fallback)).where(
        "ip <> ''"
    )
    responses_by_ip = responses.groupBy("ip").agg(
        *(F.max(name).alias(name) for name in responses.columns[1:])
    )
    location = coalesce(
        parse_primary_location(), parse_fallback_location(*_FALLBACK_RESPONSE_COLUMNS)
    )
    return _unpack_responses(responses_by_ip, location).where("source IS NOT NULL")


def enrich_geo(df: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Insert country, region, city and isp directly after the IP address column of ``df``.

    Existing location columns are replaced, and a table without an address column is returned
    unchanged. ``ip_geo`` must have at most one row per ``ip``. If it is too large to broadcast,
    hot keys such as gateway IPs are still joined without a shuffle.
    """
    ip_column = find_address_column(df)
    if ip_column is None:
        return df
    without_location = df.drop(*LOCATION_COLUMNS)
    columns = [quote_identifier(name) for name in without_location.columns]
    insert_at = without_location.columns.index(ip_column) + 1
    keyed = without_location.selectExpr(
        "*", f"string({quote_identifier(ip_column)}) AS _address"
    )
    locations = ip_geo.selectExpr("ip AS _address", *LOCATION_COLUMNS)
    joined = hybrid_join(keyed, locations, "_address")
    return joined.selectExpr(
        *columns[:insert_at], *LOCATION_COLUMNS, *columns[insert_at:]
    )


def with_country(
    logs: DataFrame, ip_geo: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add ``country`` to the logs, keeping only rows with a user, timestamp and known country.

    For batch input, the country lookup is materialized to determine its size. If it is too large to
    broadcast, the join uses ``num_partitions`` partitions, and hot keys such as gateway IPs are
    salted in proportion to their share of the rows.
    """
    countries = ip_geo.where("country <> ''").selectExpr("ip AS remote_ip", "country")
    valid_logs = logs.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    if logs.isStreaming:
        return lookup_join(valid_logs, countries, ["remote_ip"])
    if fits_broadcast_threshold(countries := materialize(countries)):
        return valid_logs.join(broadcast(countries), "remote_ip")
    join_keys = ["remote_ip", "_salt"]
    salted = salt_hot_keys(
        valid_logs, countries, "remote_ip", "timestamp", num_partitions
    )
    salted_logs, salted_countries = (
        df.repartition(num_partitions, *join_keys) if num_partitions else df
        for df in salted
    )
    return salted_logs.join(salted_countries, join_keys).drop("_salt")
