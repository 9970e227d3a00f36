"""Graph queries for detecting fraud rings and possible card-skimming terminals."""

from pyspark.sql import DataFrame, SparkSession

from cardhouse.fraud import networks
from cardhouse.fraud.rules import Screening
from cardhouse.sources.tables import Tables


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components linked by shared passports or phone numbers."""
    return networks.find_linked_client_groups(Tables.in_folder(spark, data_dir).clients)


def blacklist_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared passport or phone hops from each client to the nearest blacklisted client."""
    tables = Tables.in_folder(spark, data_dir)
    return networks.compute_blacklist_distances(tables.clients, tables.blacklist)


def shared_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients who held the same passport concurrently; the report cannot distinguish them."""
    return networks.find_shared_passports(Tables.in_folder(spark, data_dir).clients)


def terminal_risk(
    spark: SparkSession, data_dir: str, num_iterations: int = 10
) -> DataFrame:
    """Propagate risk from cards with multi-city hits to terminals over the card-terminal graph."""
    tables = Tables.in_folder(spark, data_dir)
    hits = Screening(tables).multi_city(tables.transactions)
    return networks.propagate_terminal_risk(tables.transactions, hits, num_iterations)
