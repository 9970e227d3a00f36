"""Warehouse audits, repairs and source reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from cardhouse import schemas
from cardhouse.quality import facts, histories, reconcile
from cardhouse.queries.common import (
    union_dimensions,
    get_snapshot_source,
    create_working_copy,
)
from cardhouse.schemas import CARDS, CLIENTS, DIMENSIONS, SOURCE_DIMENSIONS
from cardhouse.sources.tables import Tables
from cardhouse.warehouse.marks import read_marks


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys with inconsistent validity intervals across all four history tables."""
    tables = Tables.in_folder(spark, data_dir)
    return union_dimensions(
        DIMENSIONS, lambda dimension: histories.audit_history(tables.history(dimension))
    )


def repair_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the client history with contiguous versions per key and return the stored table."""
    warehouse = create_working_copy(spark, data_dir)
    return warehouse[CLIENTS.history].replace(
        histories.repair_history(warehouse.tables().clients)
    )


def client_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client history as a column-level change log."""
    return histories.build_change_log(Tables.in_folder(spark, data_dir).clients)


def client_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level differences between source clients and their live warehouse versions."""
    source_df = get_snapshot_source(spark, data_dir).rows(CLIENTS)
    return reconcile.diff_attributes(
        source_df, Tables.in_folder(spark, data_dir).clients
    )


def key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that were added to or deleted from the source."""
    tables = Tables.in_folder(spark, data_dir)
    source = get_snapshot_source(spark, data_dir)
    return union_dimensions(
        SOURCE_DIMENSIONS,
        lambda dimension: reconcile.diff_keys(
            source.keys(dimension), tables.history(dimension)
        ),
    )


def vanished_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of every card that the next merge will soft-delete."""
    source_keys_df = get_snapshot_source(spark, data_dir).keys(CARDS)
    return reconcile.get_deleted_key_versions(
        source_keys_df, Tables.in_folder(spark, data_dir).cards
    )


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source changes that the incremental extract will never pick up."""
    tables = Tables.in_folder(spark, data_dir)
    source = get_snapshot_source(spark, data_dir)
    watermarks = read_marks(tables.read(schemas.LOAD_MARKS))

    def reconcile_dimension(dimension: schemas.Dimension) -> DataFrame:
        return reconcile.find_missed_changes(
            source.rows(dimension),
            tables.history(dimension),
            watermarks[dimension.name],
        )

    return union_dimensions(SOURCE_DIMENSIONS, reconcile_dimension)


def source_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source's text columns against their declared widths."""
    source = get_snapshot_source(spark, data_dir)
    return union_dimensions(
        SOURCE_DIMENSIONS,
        lambda dimension: reconcile.profile_column_widths(
            source.raw(dimension), reconcile.COLUMN_WIDTHS[dimension.name]
        ),
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referential integrity violations, which cause the report to miss fraud."""
    return facts.find_broken_references(Tables.in_folder(spark, data_dir))


def compact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions from replayed files and write them partitioned by batch date."""
    warehouse = create_working_copy(spark, data_dir)
    deduplicated_df = facts.deduplicate_transactions(warehouse.tables().transactions)
    return warehouse[schemas.COMPACTED_TRANSACTIONS].replace(deduplicated_df)


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction arrival delays and when each business day became complete."""
    return facts.profile_lateness(Tables.in_folder(spark, data_dir).transactions)
