"""Offline IP geolocation from a file of CIDR blocks.

The file is CSV with the header ``network,country,region,city,isp``, where a network is an IPv4 or
IPv6 block in CIDR notation. Nested blocks are resolved by longest prefix match.
IP addresses never leave the cluster, and no API quota applies.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, explode, lit

from coursetrail.functions.addresses import parse_address_bits, parse_cidr_bits
from coursetrail.functions.geo_answers import UNRESOLVED
from coursetrail.geo.resolve import LOCATION_COLUMNS, Resolver, distinct_ips
from coursetrail.operators.bloom import BloomFilter
from coursetrail.operators.joins import fits_broadcast_threshold, hybrid_join
from coursetrail.operators.ranking import first_per_key
from coursetrail.storage.scratch import materialize, materialize_with_metrics

NETWORK_SCHEMA = (
    "network string, country string, region string, city string, isp string"
)
NETWORK_FILE = "network_file"

_FILTER_BYTES = 32 << 20


def read_network_file(spark: SparkSession, path: str) -> DataFrame:
    """Read CIDR blocks from a file or folder. Empty fields are null; ``""`` is an empty string."""
    reader = spark.read.schema(NETWORK_SCHEMA).options(header=True, enforceSchema=False)
    return reader.csv(
        path, escape='"', multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )


def locate_from_network_file(df: DataFrame, path: str) -> DataFrame:
    """Run :func:`locate_in_cidr_blocks` on the distinct IPs of any table with an address column."""
    return locate_in_cidr_blocks(
        distinct_ips(df), read_network_file(df.sparkSession, path)
    )


def locate_in_cidr_blocks(ips: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each distinct ``ip`` with a ``status`` and its block's ``prefix_length`` and location.

    The status is ``located``, ``unlisted`` or ``invalid``. Duplicate blocks keep the location that
    sorts first. Raises ``ValueError`` if a block is not valid CIDR.

    Each IP is truncated to every prefix length in ``blocks``, and these prefixes are equi-joined to
    the blocks. If the block table is too large to broadcast, a Bloom filter first drops nearly all
    non-matching prefixes, and hot keys (wide blocks with many IPs) are joined without a shuffle.
    """
    valid_blocks, metrics = _validate_blocks(blocks)
    addresses = materialize(ips.select("ip", parse_address_bits("ip").alias("bits")))
    prefix_lengths = lit(sorted(metrics["lengths"])).cast("array<int>")
    prefixes = (
        addresses.withColumn("prefix_length", explode(prefix_lengths))
        .where("prefix_length < length(bits)")
        .selectExpr("ip", "prefix_length", "left(bits, 1 + prefix_length) AS block")
    )
    if not fits_broadcast_threshold(valid_blocks):
        hash_expr = "xxhash64(block)"
        prefixes = BloomFilter.of(
            valid_blocks, hash_expr, metrics["count"], _FILTER_BYTES
        ).admit(prefixes, hash_expr)
    matches = hybrid_join(prefixes, valid_blocks, "block").where("network IS NOT NULL")
    longest_matches = first_per_key(matches, ["ip"], [desc("prefix_length")])
    status_expr = """CASE WHEN bits IS NULL THEN 'invalid'
                     WHEN network IS NULL THEN 'unlisted'
                     ELSE 'located' END AS status"""
    located = addresses.join(longest_matches, "ip", "left")
    return located.selectExpr("ip", status_expr, "prefix_length", *LOCATION_COLUMNS)


def make_network_file_resolver(path: str) -> Resolver:
    """Create an audit resolver backed only by the network file at ``path``."""
    source_expr = f"if(status = 'located', '{NETWORK_FILE}', '{UNRESOLVED}') AS source"
    columns = ("ip", source_expr, *LOCATION_COLUMNS)
    return lambda ips: locate_from_network_file(ips, path).selectExpr(*columns)


def _validate_blocks(blocks: DataFrame) -> tuple[DataFrame, dict]:
    """Deduplicate, materialize and validate blocks, collecting ``count`` and prefix ``lengths``."""
    order_by = [asc_nulls_last(column) for column in LOCATION_COLUMNS]
    distinct_blocks, metrics = materialize_with_metrics(
        first_per_key(
            blocks.withColumn("block", parse_cidr_bits("network")), ["block"], order_by
        ),
        count="count(*)",
        lengths="collect_set(length(block) - 1)",
        unusable="max(if(block IS NULL, ifnull(network, ''), NULL))",
    )
    if metrics["unusable"] is not None:
        raise ValueError(
            f"The network {metrics['unusable']!r} is not a block in CIDR notation"
        )
    return distinct_blocks, metrics
