"""Link analyses over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.links import accounts, communities, footprints
from coursetrail.plans.requests import get_valid_requests
from coursetrail.sources.tables import Tables


def account_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account pairs that share a private address or a session."""
    return accounts.account_links(Tables.open(spark, folder).web_logs)


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the account link graph."""
    return accounts.find_linked_components(account_links(spark, folder))


def linked_account_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the k-core number of each linked account."""
    return accounts.compute_link_core_numbers(account_links(spark, folder))


def account_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return dense communities of linked accounts, each small enough to review as one case."""
    return communities.account_communities(account_links(spark, folder))


def audit_link_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts within three hops of each audited login."""
    tables = Tables.open(spark, folder)
    requests = get_valid_requests(tables.audit_requests)
    return accounts.compute_link_distances(
        account_links(spark, folder), requests, tables.pseudonyms
    )


def similar_address_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return account pairs with similar footprints, which may belong to the same person."""
    return footprints.find_similar_footprints(Tables.open(spark, folder).web_logs)
