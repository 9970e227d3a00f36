"""Shared query helpers: default dates, scratch warehouses and scratch drop folders."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import schemas
from cardhouse.operators.rows import union_all
from cardhouse.runtime import create_scratch_dir
from cardhouse.schemas import Dimension
from cardhouse.sources.database import SnapshotSource
from cardhouse.sources.drop import TRANSACTIONS, DropFolder, filter_pending
from cardhouse.sources.packed import lines_to_chunks, unpack_files, workbooks_to_chunks
from cardhouse.sources.tables import Tables, read_table
from cardhouse.sources.transaction_files import parse_numbered_lines
from cardhouse.warehouse.store import Warehouse

LAST_LOADED_DATE = date(2024, 2, 28)
RUN_DATE = date(2024, 3, 2)


def create_working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a writable scratch warehouse based on the one in ``data_dir``."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"), base=data_dir)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with no tables in a scratch directory."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def get_snapshot_source(spark: SparkSession, data_dir: str) -> SnapshotSource:
    """Return the source system snapshot exported to ``data_dir``."""
    return SnapshotSource(Tables.in_folder(spark, data_dir))


def create_empty_drop(spark: SparkSession) -> DropFolder:
    """Create an empty drop folder in a scratch directory."""
    return DropFolder(spark, create_scratch_dir(spark, "drop"))


def read_packed_chunks(
    spark: SparkSession, data_dir: str, *, text: bool = True, workbooks: bool = True
) -> DataFrame:
    """Read the files packed in the ``data_dir`` tables as chunks for ``unpack_files``."""
    chunk_dfs = []
    if text:
        chunk_dfs.append(
            lines_to_chunks(read_table(spark, data_dir, schemas.DROP_LINES))
        )
    if workbooks:
        chunk_dfs.append(
            workbooks_to_chunks(read_table(spark, data_dir, schemas.DROP_WORKBOOKS))
        )
    return union_all(chunk_dfs)


def unpack_drop(spark: SparkSession, data_dir: str, **file_types: bool) -> DropFolder:
    """Unpack the output of ``read_packed_chunks`` into a new drop folder."""
    drop_folder = create_empty_drop(spark)
    unpack_files(read_packed_chunks(spark, data_dir, **file_types), drop_folder)
    return drop_folder


def read_packed_workbooks(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read pending workbooks of the given kind from their table, rebalanced across tasks."""
    return filter_pending(
        read_table(spark, data_dir, schemas.DROP_WORKBOOKS), kind
    ).hint("rebalance")


def read_packed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the lines of pending transaction files directly from their table."""
    lines = read_table(spark, data_dir, schemas.DROP_LINES)
    return parse_numbered_lines(filter_pending(lines, TRANSACTIONS))


def union_dimensions(
    dimensions: Iterable[Dimension], build_df: Callable[[Dimension], DataFrame]
) -> DataFrame:
    """Union the ``build_df`` result for each dimension, with a leading ``table_name`` column."""
    return union_all(
        build_df(dimension).select(F.lit(dimension.name).alias("table_name"), "*")
        for dimension in dimensions
    )


def key_and_attributes(dimension: Dimension) -> list[Column]:
    """Return the common dimension columns: ``record_key`` and an ``attributes`` string array."""
    attributes = F.array([F.col(name).cast("string") for name in dimension.attributes])
    return [F.col(dimension.key).alias("record_key"), attributes.alias("attributes")]
