"""Cardholder queries and transaction lookups, joins and aggregations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardhouse.analytics import activity, directory, sketches
from cardhouse.fraud.attempts import PROBING_SECONDS
from cardhouse.operators import days
from cardhouse.operators.rows import where_equal
from cardhouse.queries.common import LAST_LOADED_DATE
from cardhouse.schemas import TRANSACTION
from cardhouse.sources.tables import Tables


def cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current directory: every live card with its live account and client."""
    return directory.get_cardholders(Tables.in_folder(spark, data_dir)).select(
        "card_num",
        "account_num",
        "valid_to",
        "client_id",
        "fio",
        "passport_num",
        "phone",
    )


def account_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every live account with its live client, including accounts without a card."""
    return directory.get_account_holders(Tables.in_folder(spark, data_dir))


def client_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction totals for each live client across their accounts and cards."""
    return directory.build_client_portfolios(Tables.in_folder(spark, data_dir))


def blacklist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all live clients against the passport blacklist."""
    return directory.screen_clients_against_blacklist(Tables.in_folder(spark, data_dir))


def expiry_watchlist(
    spark: SparkSession,
    data_dir: str,
    today: date = LAST_LOADED_DATE,
    days_ahead: int = 30,
) -> DataFrame:
    """Return live cards that will start violating the expiry rules within ``days_ahead`` days."""
    return directory.find_expiring_cards(
        Tables.in_folder(spark, data_dir), today, days_ahead
    )


def ownership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each card's ownership timeline from the card, account and client histories."""
    return directory.build_ownership_timeline(Tables.in_folder(spark, data_dir))


def rejected_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected cash withdrawals."""
    transactions = Tables.in_folder(spark, data_dir).transactions.select(*TRANSACTION)
    return where_equal(transactions, oper_type="WITHDRAW", oper_result="REJECT")


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its account, client and terminal as of the transaction time."""
    return activity.enrich_transactions(Tables.in_folder(spark, data_dir))


def daily_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per account, attributing each card to its account as of midnight."""
    return activity.compute_daily_account_totals(Tables.in_folder(spark, data_dir))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's count, rejects and amount over the trailing hour."""
    return activity.compute_card_velocity(
        Tables.in_folder(spark, data_dir).transactions
    )


def city_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover and rejects by day, city and operation type, with subtotals."""
    return activity.compute_city_turnover(Tables.in_folder(spark, data_dir))


def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last transaction time of each business day."""
    return days.compute_day_bounds(Tables.in_folder(spark, data_dir).transactions)


def daily_working_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions into daily working sets, each with its bounds and a 20-minute lookback."""
    transactions = Tables.in_folder(spark, data_dir).transactions
    return days.build_daily_working_sets(transactions, PROBING_SECONDS).select(
        "day",
        "day_first",
        "day_last",
        "trans_id",
        "trans_date",
        "card_num",
        "is_lookback",
    )


def active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards used in each city, per day and per trailing week."""
    tables = Tables.in_folder(spark, data_dir)
    return sketches.estimate_active_cards(tables.transactions, tables.terminals)


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 transaction amounts as a basis for alert thresholds."""
    return sketches.estimate_amount_quantiles(
        Tables.in_folder(spark, data_dir).transactions, (50, 95, 99)
    )


def busiest_keys(spark: SparkSession, data_dir: str, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: cards and terminals with an outsized share of a day's transactions."""
    return sketches.find_heavy_hitters(
        Tables.in_folder(spark, data_dir).transactions, share
    )
