"""A geolocation cache that persists across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coursetrail.geo.resolve import RESOLVED_SCHEMA, Resolver
from coursetrail.storage.bucketed_table import BucketedTable
from coursetrail.storage.scratch import (
    discarding_intermediates,
    materialize_with_count,
    stored,
)


def geo_cache(spark: SparkSession, path: str) -> BucketedTable:
    """Open the cache at ``path``: one row per IP, with the number of the run that inserted it."""
    return BucketedTable(spark, path, f"{RESOLVED_SCHEMA}, run_no int", "ip")


def update_geo_cache(
    cache: BucketedTable, ips: DataFrame, resolver: Resolver, run_no: int | None = None
) -> None:
    """Resolve and insert the cache misses among the distinct addresses in ``ips``.

    Failed lookups are cached too and entries are immutable, so no address is looked up twice. If
    ``run_no`` is omitted, runs that insert rows are numbered from 1. Only the buckets for these
    addresses are read, so the cost of a small update is independent of the cache size.
    """
    with discarding_intermediates(ips.sparkSession):
        ips = stored(ips)
        misses, miss_count = materialize_with_count(
            ips.join(cache.read_matching(ips), "ip", "left_anti")
        )
        if miss_count:
            cache.add(
                resolver(misses).withColumn("run_no", lit(run_no or cache.version + 1))
            )


def make_cached_resolver(resolver: Resolver, cache: BucketedTable) -> Resolver:
    """Wrap ``resolver`` in a read-through cache, so it is called only for cache misses."""

    def resolve_with_cache(ips: DataFrame) -> DataFrame:
        ips = stored(ips)
        update_geo_cache(cache, ips, resolver)
        return cache.read_matching(ips).drop("run_no")

    return resolve_with_cache
