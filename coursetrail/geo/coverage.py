"""Geolocation quality metrics, lookup quota usage and imputation of missing locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_substr

from coursetrail.functions.columns import ColumnOrName, named_exprs
from coursetrail.geo.resolve import with_both_locations
from coursetrail.operators.joins import lookup_join

MONTHLY_QUOTA = 50_000


def extract_network_prefix(ip: ColumnOrName) -> Column:
    """Return an IP address up to and including its last dot or colon, or null if it has neither."""
    return regexp_substr(ip, lit("(?s)^.*[.:]"))


def infer_missing_locations(resolved: DataFrame) -> DataFrame:
    """For each IP without a country, impute the most common known location in its network.

    Ties are broken by country, region and city in ascending order.
    """
    network = extract_network_prefix("ip")
    addresses = resolved.fillna("", ["country", "region", "city"]).withColumn(
        "network", network
    )
    top_locations = (
        addresses.where("country <> '' AND network IS NOT NULL")
        .groupBy("network", "country", "region", "city")
        .agg(*named_exprs(votes="count(*)"))
        .groupBy("network")
        .agg(
            *named_exprs(
                top="min(struct(-votes, country, region, city, votes))",
                voters="sum(votes)",
            )
        )
    )
    return lookup_join(
        addresses.where("country = ''"), top_locations, ["network"], "left"
    ).selectExpr(
        "ip",
        "top.country",
        "top.region",
        "top.city",
        "ifnull(top.votes, 0) AS votes",
        "ifnull(voters, 0) AS neighbours",
    )


def compare_providers(
    logs: DataFrame, primary: DataFrame, fallback: DataFrame
) -> DataFrame:
    """Count IP addresses and log rows, grouped by the country that each provider returns."""
    traffic = (
        logs.where("remote_ip <> ''")
        .groupBy(col("remote_ip").alias("ip"))
        .agg(*named_exprs(log_rows="count(DISTINCT id)"))
    )
    country_labels = named_exprs(
        primary_country=_country_label_sql("by_primary"),
        fallback_country=_country_label_sql("by_fallback"),
    )
    return (
        with_both_locations(traffic, primary, fallback)
        .groupBy(*country_labels)
        .agg(
            *named_exprs(
                addresses="count(*)",
                same_city="count_if(by_primary.city = by_fallback.city AND by_primary.city <> '')",
                log_rows="sum(log_rows)",
            )
        )
    )


def _country_label_sql(location: str) -> str:
    return f"""CASE WHEN {location} IS NULL THEN '(rejected)'
                    WHEN {location}.country <> '' THEN {location}.country
                    ELSE '(blank)' END"""


def count_monthly_lookups(logs: DataFrame, quota: int = MONTHLY_QUOTA) -> DataFrame:
    """Count the lookups needed per UTC month, with and without a persistent cache."""
    ip_months = (
        logs.where("timestamp IS NOT NULL AND remote_ip <> ''")
        .selectExpr("remote_ip", "trunc(CAST(timestamp AS date), 'month') AS month")
        .distinct()
        .withColumn("first_month", F.min("month").over(Window.partitionBy("remote_ip")))
    )
    monthly_counts = ip_months.groupBy("month").agg(
        *named_exprs(
            addresses="count(*)", new_addresses="count_if(month = first_month)"
        )
    )
    # The unpartitioned window is safe because its input has only one row per calendar month.
    return monthly_counts.withColumns(
        {
            "cache_size": F.sum("new_addresses").over(Window.orderBy("month")),
            "allowance_share": col("new_addresses") / quota,
        }
    )
