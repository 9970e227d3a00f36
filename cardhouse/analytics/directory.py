"""Reports on current clients, accounts and cards, and on card ownership history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.fraud.cities import filter_card_successes
from cardhouse.fraud.owners import get_blacklisted_passports
from cardhouse.functions.outcomes import IS_SUCCESS, total_amount
from cardhouse.functions.text import full_name
from cardhouse.operators.periods import intersect, merge_adjacent
from cardhouse.sources.tables import Tables


def get_account_holders(tables: Tables) -> DataFrame:
    """Return active accounts that belong to an active client, with the client's details."""
    accounts = tables.accounts.live().selectExpr(
        "account_num", "valid_to", "client AS client_id"
    )
    clients = tables.clients.live().select(
        "client_id",
        full_name().alias("fio"),
        "passport_num",
        "passport_valid_to",
        "phone",
    )
    return accounts.join(clients, "client_id")


def get_cardholders(tables: Tables) -> DataFrame:
    """Return active cards joined to the accounts from ``get_account_holders``."""
    cards = tables.cards.live().select("card_num", "account_num")
    return cards.join(get_account_holders(tables), "account_num")


def build_client_portfolios(tables: Tables) -> DataFrame:
    """Return each active client's accounts, cards and per-card transaction totals.

    Clients without accounts or cards are included.
    """
    accounts = tables.accounts.live().selectExpr("account_num", "client AS client_id")
    totals = tables.transactions.groupBy("card_num").agg(
        F.count("*").alias("n_transactions"),
        total_amount(IS_SUCCESS).alias("success_amt"),
        F.max("trans_date").alias("last_trans_date"),
    )
    cards = (
        tables.cards.live()
        .select("card_num", "account_num")
        .join(totals, "card_num", "left")
    )
    return (
        tables.clients.live_keys()
        .join(accounts.join(cards, "account_num", "left"), "client_id", "left")
        .select("client_id", "account_num", *totals.columns)
        .fillna(0, ["n_transactions", "success_amt"])
    )


def screen_clients_against_blacklist(tables: Tables) -> DataFrame:
    """Return each active client with a summary of blacklist entries for their current passport."""
    return (
        tables.clients.live()
        .join(get_blacklisted_passports(tables.blacklist), "passport_num", "left")
        .select("client_id", "passport_num", "n_entries", "blocked_from")
        .fillna(0, ["n_entries"])
    )


def find_expiring_cards(tables: Tables, today: date, days_ahead: int) -> DataFrame:
    """Find active cards whose account or passport expires within the next ``days_ahead`` days.

    Cards whose earliest expiry date is on or before ``today`` are excluded.
    """
    last_success = (
        filter_card_successes(tables.transactions)
        .groupBy("card_num")
        .agg(F.max("trans_date").alias("last_success"))
    )
    cause_expr = """CASE
        WHEN valid_to = passport_valid_to THEN 'both'
        WHEN valid_to = expires_on THEN 'account'
        ELSE 'passport'
    END AS cause"""
    return (
        get_cardholders(tables)
        .withColumn("expires_on", F.least("valid_to", "passport_valid_to"))
        .filter(
            F.col("expires_on").between(
                today + timedelta(1), today + timedelta(days_ahead)
            )
        )
        .selectExpr("card_num", "client_id", "phone", "expires_on", cause_expr)
        .join(last_success, "card_num", "left")
    )


def build_ownership_timeline(tables: Tables) -> DataFrame:
    """Build the contiguous periods in which a card had the same account, client and passport."""
    accounts = tables.accounts.timeline(F.expr("client AS client_id"))
    holders = intersect(accounts, tables.clients.timeline("passport_num"), "client_id")
    ownership = intersect(tables.cards.timeline("account_num"), holders, "account_num")
    return merge_adjacent(ownership).select(
        "card_num",
        "valid_from",
        "valid_until",
        "account_num",
        "client_id",
        "passport_num",
    )
