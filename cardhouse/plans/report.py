"""Build and publish the fraud report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.fraud.rules import DOCUMENT_RULES, Screening, Thresholds, to_report_rows
from cardhouse.functions.time import timestamp_literal, truncate_to_day
from cardhouse.operators.days import expand_days, collect_distinct_dates
from cardhouse.operators.skew import Traffic
from cardhouse.schemas import LOADED_FILES, REPORT, TRANSACTIONS
from cardhouse.warehouse.calendar import find_partitions_for_days
from cardhouse.warehouse.journal import list_runs
from cardhouse.warehouse.kept import HistoryCache
from cardhouse.warehouse.store import Warehouse


def publish_report(
    warehouse: Warehouse,
    report_date: date,
    thresholds: Thresholds = Thresholds(),
    history_cache: HistoryCache | None = None,
) -> None:
    """Write the fraud hits for ``report_date``, overwriting that date's report partition."""
    hits_df = get_hits_for_date(warehouse, report_date, thresholds, history_cache)
    report_df = to_report_rows(
        hits_df, timestamp_literal(report_date).alias("report_dt")
    )
    warehouse[REPORT].replace_partitions(report_df, [report_date])


def get_hits_for_date(
    warehouse: Warehouse,
    report_date: date,
    thresholds: Thresholds = Thresholds(),
    history_cache: HistoryCache | None = None,
) -> DataFrame:
    """Return the fraud hits for ``report_date``, reading only the relevant partitions.

    If that date had runs, the report covers every file they loaded: document rules apply to the
    files' rows and pattern rules to their batch dates. Otherwise it covers that date's batch.

    Args:
        history_cache: Cached histories shared with the reports for other dates.
    """
    if any(run.date == report_date for run in list_runs(warehouse)):
        load_filter = F.col("load_date") == report_date
        batch_dates = collect_distinct_dates(
            warehouse[LOADED_FILES].read().filter(load_filter), "batch_date"
        )
    else:
        load_filter = F.lit(True)
        batch_dates = [report_date]
    loaded_df = warehouse[TRANSACTIONS].read(batch_dates).filter(load_filter)
    with_lookback_df = find_partitions_for_days(
        warehouse, expand_days(batch_dates, thresholds.lookback, 0)
    )
    tables = (
        history_cache.among(warehouse.tables()) if history_cache else warehouse.tables()
    )
    screener = Screening(tables, thresholds, Traffic(with_lookback_df))
    return screener.nightly_hits(loaded_df, with_lookback_df, batch_dates)


def rebuild_report(warehouse: Warehouse, thresholds: Thresholds = Thresholds()) -> None:
    """Rebuild the full report in one job. Readers see the old version until the job completes."""
    tables = warehouse.tables()
    screener = Screening(
        tables, thresholds, columns=["trans_id", "trans_date", "batch_date"]
    )
    hits_df = screener.all_hits(tables.transactions)
    is_document_rule = F.col("event_type").isin(*DOCUMENT_RULES)
    report_date = F.when(is_document_rule, truncate_to_day("batch_date")).otherwise(
        truncate_to_day("trans_date")
    )
    warehouse[REPORT].replace(to_report_rows(hits_df, report_date.alias("report_dt")))


def read_report(warehouse: Warehouse) -> DataFrame:
    """Read the stored report without its partition column."""
    return warehouse[REPORT].read().drop(REPORT.partition)
