"""End-to-end nightly runs: incremental load, initial load and failure recovery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardhouse.plans.nightly import NightlyJob
from cardhouse.plans.report import read_report
from cardhouse.queries.common import (
    RUN_DATE,
    create_empty_warehouse,
    get_snapshot_source,
    unpack_drop,
    create_working_copy,
)
from cardhouse.warehouse.cleanup import clean_up
from cardhouse.warehouse.status import get_load_status, get_table_sizes


def nightly_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the file drop and source changes in one run and return the new report rows."""
    warehouse = create_working_copy(spark, data_dir)
    NightlyJob(
        warehouse, unpack_drop(spark, data_dir), get_snapshot_source(spark, data_dir)
    ).run(run_date)
    return read_report(warehouse)


def catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each pending date, e.g. after an outage, and return the report rows of all runs."""
    warehouse = create_working_copy(spark, data_dir)
    NightlyJob(
        warehouse, unpack_drop(spark, data_dir), get_snapshot_source(spark, data_dir)
    ).catch_up()
    return read_report(warehouse)


def catch_up_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, purge staging and superseded data, and report what was retained and removed."""
    warehouse = create_working_copy(spark, data_dir)
    NightlyJob(
        warehouse, unpack_drop(spark, data_dir), get_snapshot_source(spark, data_dir)
    ).catch_up()
    return clean_up(warehouse)


def restart_drill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stop between the fact and history loads, restart, rerun, and return the table sizes."""
    warehouse = create_working_copy(spark, data_dir)
    drop = unpack_drop(spark, data_dir)
    for stop_after in ("store_facts", None, None):
        NightlyJob(warehouse, drop, get_snapshot_source(spark, data_dir)).run(
            run_date, stop_after
        )
    return get_table_sizes(warehouse)


def first_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load a new warehouse from the file drop and source, and return watermarks and row counts."""
    warehouse = create_empty_warehouse(spark)
    NightlyJob(
        warehouse, unpack_drop(spark, data_dir), get_snapshot_source(spark, data_dir)
    ).run(run_date)
    return get_load_status(warehouse)


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's watermark and row count before any run."""
    return get_load_status(create_working_copy(spark, data_dir))
