"""Streaming IP geolocation and new-country alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, first, greatest, least

from coursetrail.functions.columns import named_exprs
from coursetrail.geo.resolve import RESOLVED_SCHEMA, Resolver, with_country
from coursetrail.operators.joins import union_all
from coursetrail.operators.ranking import first_per_key
from coursetrail.storage.keyed_table import KeyedTable
from coursetrail.storage.scratch import materialize
from coursetrail.streaming.job import StreamJob


class LiveGeoCache(StreamJob):
    """Geolocates each new IP address and maintains its first-seen and last-seen timestamps."""

    def __init__(self, spark: SparkSession, root: str, resolver: Resolver) -> None:
        super().__init__(root)
        self.resolve = resolver
        schema = f"{RESOLVED_SCHEMA}, first_seen timestamp_ntz, last_seen timestamp_ntz"
        self.cache = KeyedTable(spark, f"{root}/addresses", schema, ["ip"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("remote_ip <> ''").selectExpr(
            "remote_ip AS ip", "timestamp"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_ips = batch_df.groupBy("ip").agg(
            *named_exprs(earliest="min(timestamp)", latest="max(timestamp)")
        )
        seen_columns = {
            "first_seen": least("first_seen", "earliest"),
            "last_seen": greatest("last_seen", "latest"),
        }
        cached_ips = self.cache.read_matching(batch_ips, ["ip"])
        entries = materialize(
            batch_ips.join(cached_ips, "ip", "left").withColumns(seen_columns)
        )
        cache_misses = entries.where("source IS NULL").select("ip", *seen_columns)
        resolved_ips = self.resolve(cache_misses.select("ip")).join(cache_misses, "ip")
        self.cache.merge(union_all([entries.where("source IS NOT NULL"), resolved_ips]))

    def result(self) -> DataFrame:
        """Return one row for each IP address seen."""
        return self.cache.read()


class NewCountryAlerts(StreamJob):
    """Raises one alert for each country an account is seen in after its first.

    The earliest request from every country is stored, including the first country, because a late
    row can change which country came first. That retracts one alert and raises another.
    """

    def __init__(self, spark: SparkSession, root: str, ip_geo: DataFrame) -> None:
        super().__init__(root)
        self.ip_geo = materialize(ip_geo)
        schema = """user_id bigint, country string, first_country string, log_id bigint,
            first_seen timestamp_ntz, ip string"""
        self.entries = KeyedTable(
            spark, f"{root}/countries", schema, ["user_id", "country"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_country(stream_df, self.ip_geo).selectExpr(
            "user_id",
            "country",
            "id AS log_id",
            "timestamp AS first_seen",
            "remote_ip AS ip",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self.entries.keys
        order_by = ["first_seen", "log_id"]
        incoming_df = materialize(first_per_key(batch_df, keys, order_by))
        existing_df = self.entries.read_matching(incoming_df, ["user_id"])
        candidates = union_all(
            [incoming_df, existing_df.withColumnRenamed("first_country", "was_first")]
        )
        earliest_df = first_per_key(
            candidates, keys, [*order_by, asc_nulls_last("was_first")]
        )
        # Each user's window partition has only one row per country.
        first_country = first("country").over(
            Window.partitionBy("user_id").orderBy(*order_by)
        )
        updated_df = earliest_df.withColumn("first_country", first_country)
        self.entries.merge(updated_df.where("first_country IS DISTINCT FROM was_first"))

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self.entries.read().where("country <> first_country")
