"""Truncate staging and vacuum replaced data so old passport and phone numbers do not accumulate.

A run deletes only the folders it created. Data left by earlier runs is counted and listed for the
storage owner to delete. Base tables, high-water marks, quarantine tables and the landing zone are
never modified.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse import schemas
from cardhouse.operators.rows import union_all
from cardhouse.runtime import run_concurrently
from cardhouse.schemas import TableSpec
from cardhouse.warehouse.journal import get_unfinished_run
from cardhouse.warehouse.store import Warehouse

_TABLE_GROUPS = {
    **{spec.name: [spec] for spec in schemas.STORED_TABLES},
    "staging": schemas.STAGING,
}


def clean_up(warehouse: Warehouse) -> DataFrame:
    """Truncate staging and delete unreferenced data. Safe to interrupt at any point and rerun.

    Returns:
        One row for each fact table, history table, the report and ``staging`` as a whole, with
        ``n_rows`` (visible to readers), ``n_leftover`` (unreferenced but still on storage) and
        ``n_removed``.

    Raises:
        RuntimeError: If a nightly run is unfinished, since it still needs its staging tables.
    """
    if run := get_unfinished_run(warehouse):
        raise RuntimeError(f"Finish the run of {run.date} before cleaning up.")
    for spec in schemas.STAGING:
        warehouse[spec].clear()
    jobs = (
        partial(_vacuum_tables, warehouse, name, specs)
        for name, specs in _TABLE_GROUPS.items()
    )
    return union_all(run_concurrently(warehouse.spark, jobs))


def unused_folders(
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = (*schemas.STORED_TABLES, *schemas.STAGING),
) -> list[str]:
    """List the folders that the current table versions do not reference."""
    return [folder for spec in specs for folder in warehouse[spec].unused_folders()]


def _vacuum_tables(
    warehouse: Warehouse, name: str, specs: Sequence[TableSpec]
) -> DataFrame:
    n_unused_before = _count_unused_rows(warehouse, specs)
    for spec in specs:
        warehouse[spec].remove_unused()
    n_unused_after = _count_unused_rows(warehouse, specs)
    return union_all(warehouse[spec].read().select() for spec in specs).select(
        F.lit(name).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.lit(n_unused_after).cast("long").alias("n_leftover"),
        F.lit(n_unused_before - n_unused_after).cast("long").alias("n_removed"),
    )


def _count_unused_rows(warehouse: Warehouse, specs: Sequence[TableSpec]) -> int:
    """Count the rows in unreferenced folders from the footers of completed Parquet files."""
    if not (folders := unused_folders(warehouse, specs)):
        return 0
    reader = warehouse.spark.read.schema("any_column int")
    return reader.parquet(*folders, recursiveFileLookup=True).count()
