"""Run the streaming jobs over stored tables.

Each table is replayed in several deliveries. The job stops after each delivery and resumes from
its checkpoint for the next one.
"""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import schemas
from cardhouse.functions.time import to_day
from cardhouse.operators.days import collect_distinct_dates
from cardhouse.queries.common import (
    RUN_DATE,
    create_empty_drop,
    create_empty_warehouse,
    key_and_attributes,
    union_dimensions,
    create_working_copy,
)
from cardhouse.runtime import create_scratch_dir
from cardhouse.schemas import ACCOUNTS, Dimension, TableSpec
from cardhouse.sources.packed import lines_to_chunks, unpack_files
from cardhouse.sources.tables import Tables, read_table
from cardhouse.streaming import ledgers, patterns
from cardhouse.streaming.base import Feed, StreamJob
from cardhouse.streaming.changes import ChangeCapture
from cardhouse.streaming.loads import FileIngest, HistoryUpdates
from cardhouse.streaming.monitor import FeedMonitor

NUM_DELIVERIES = 2


def ingest_files(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest each transactions file exactly once on arrival and return per-file load statistics."""
    drop = create_empty_drop(spark)
    job = FileIngest(create_empty_warehouse(spark), _folder(spark), drop, run_date)
    for lines_df in _split_by_key(
        read_table(spark, data_dir, schemas.DROP_LINES), "file_path"
    ):
        unpack_files(lines_to_chunks(lines_df), drop)
        job.drain(drop.transaction_stream())
    return job.results()


def account_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Update the account history from a stream of source rows."""
    job = HistoryUpdates(
        create_working_copy(spark, data_dir), _folder(spark), ACCOUNTS, run_date
    )
    source_df = read_table(spark, data_dir, ACCOUNTS.source)
    return _run_job(job, ACCOUNTS.source, _split_by_key(source_df, "account"))


def captured_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source's CDC log to the client, account and card histories and return them."""
    warehouse = create_working_copy(spark, data_dir)
    changes_df = read_table(spark, data_dir, schemas.SOURCE_CHANGES)
    job = ChangeCapture(warehouse, _folder(spark))
    _run_job(
        job,
        schemas.SOURCE_CHANGES,
        _split_by_arrival_date(changes_df, to_day("arrived_at")),
    )

    def read_history(dimension: Dimension) -> DataFrame:
        return (
            warehouse[dimension.history]
            .read()
            .select(
                *key_and_attributes(dimension),
                "effective_from",
                "effective_to",
                "deleted_flg",
            )
        )

    return union_dimensions(schemas.SOURCE_DIMENSIONS, read_history)


def unique_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, even when files are redelivered days later."""
    return _replay_transactions(
        ledgers.TransactionDeduplicator(spark, _folder(spark)), data_dir
    )


def terminal_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly counts, rejects and turnover per terminal, including late-arriving rows."""
    return _replay_transactions(
        ledgers.HourlyTerminalTotals(spark, _folder(spark)), data_dir
    )


def document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen incoming transactions for invalid passports and expired accounts."""
    tables = Tables.in_folder(spark, data_dir)
    return _replay_transactions(
        ledgers.DocumentAlerts(spark, _folder(spark), tables), data_dir
    )


def multi_city_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card use in multiple cities, handling cross-batch patterns and out-of-order rows."""
    terminals = Tables.in_folder(spark, data_dir).terminals
    return _replay_transactions(
        patterns.MultiCityAlerts(spark, _folder(spark), terminals), data_dir
    )


def probing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three rejects with decreasing amounts followed by a success.

    Handles cross-batch patterns and out-of-order rows.
    """
    cards = Tables.in_folder(spark, data_dir).cards
    return _replay_transactions(
        patterns.ProbingAlerts(spark, _folder(spark), cards), data_dir
    )


def reject_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rejects to later successes to distinguish harmless retries from failed attempts."""
    return _replay_transactions(patterns.RejectRetries(spark, _folder(spark)), data_dir)


def card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of card activity with three or more rejects."""
    return _replay_transactions(patterns.CardBursts(spark, _folder(spark)), data_dir)


def feed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, late rows and rows beyond the allowed lateness per batch date."""
    return _replay_transactions(FeedMonitor(spark, _folder(spark)), data_dir)


def _folder(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "stream")


def _replay_transactions(job: StreamJob, data_dir: str) -> DataFrame:
    """Run a job over all transactions, delivered in batch date order."""
    transactions_df = read_table(job.spark, data_dir, schemas.TRANSACTIONS)
    return _run_job(
        job,
        schemas.TRANSACTION_FEED,
        _split_by_arrival_date(transactions_df, F.col("batch_date")),
    )


def _split_by_arrival_date(df: DataFrame, arrival_date: Column) -> list[DataFrame]:
    """Split the rows into deliveries by arrival date."""
    dates = collect_distinct_dates(df, arrival_date)
    chunk_size = max(ceil(len(dates) / NUM_DELIVERIES), 1)
    offsets = range(0, NUM_DELIVERIES * chunk_size, chunk_size)
    return [
        df.filter(arrival_date.isin(dates[offset : offset + chunk_size]))
        for offset in offsets
    ]


def _split_by_key(df: DataFrame, key: str) -> list[DataFrame]:
    """Split the rows into deliveries by key hash, keeping rows with the same key together."""
    bucket = F.pmod(F.xxhash64(key), F.lit(NUM_DELIVERIES))
    return [df.filter(bucket == index) for index in range(NUM_DELIVERIES)]


def _run_job(job: StreamJob, spec: TableSpec, deliveries: list[DataFrame]) -> DataFrame:
    feed = Feed(job.spark, f"{job.folder}/feed", spec)
    for delivery_df in deliveries:
        feed.publish(delivery_df)
        job.drain(feed.stream())
    return job.results()
