"""Geolocation jobs over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.geo import coverage, resolve
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import materialize, new_scratch_path


def distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct IPs in the web logs that need a lookup."""
    return resolve.distinct_ips(Tables.open(spark, folder).web_logs)


def parse_primary_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the primary provider's responses. Rejected responses yield all-null fields."""
    return resolve.parse_primary_geo(Tables.open(spark, folder).geo_primary)


def parse_fallback_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the fallback provider's responses. Rejected responses yield all-null fields."""
    return resolve.parse_fallback_geo(Tables.open(spark, folder).geo_fallback)


def resolve_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Return one location per IP in the web logs, along with its source provider."""
    tables = Tables.open(spark, folder)
    ips = resolve.distinct_ips(tables.web_logs)
    return resolve.resolve_geo(ips, tables.geo_primary, tables.geo_fallback)


def enrich_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every web log row with the location and ISP of its IP."""
    tables = Tables.open(spark, folder)
    logs = tables.web_logs.select("id", "user_id", "timestamp", "remote_ip", "url")
    ip_geo = resolve.build_location_lookup(tables.geo_primary, tables.geo_fallback)
    return resolve.enrich_geo(logs, ip_geo)


def infer_missing_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a location for each IP that has no country."""
    return coverage.infer_missing_locations(materialize(resolve_geo(spark, folder)))


def geo_provider_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Report where the two providers agree, disagree or fail, and how much traffic is affected."""
    tables = Tables.open(spark, folder)
    return coverage.compare_providers(
        tables.web_logs, tables.geo_primary, tables.geo_fallback
    )


def geo_lookup_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the lookups needed each month with the primary provider's quota."""
    return coverage.count_monthly_lookups(Tables.open(spark, folder).web_logs)
