"""Queries for the fraud rules, the fraud report and fraud desk analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardhouse.fraud import attempts, cities, desk, legacy
from cardhouse.fraud.rules import (
    BAD_PASSPORT,
    EXPIRED_ACCOUNT,
    Screening,
    to_report_rows,
)
from cardhouse.plans.report import publish_report, read_report, rebuild_report
from cardhouse.queries.common import (
    LAST_LOADED_DATE,
    read_packed_workbooks,
    create_working_copy,
)
from cardhouse.schemas import FRAUD_LABELS
from cardhouse.sources.drop import BLACKLIST
from cardhouse.sources.tables import Tables
from cardhouse.sources.workbooks import backdated_entries, read_blacklist


def bad_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1: flag successful transactions made with an expired or blacklisted passport."""
    tables = Tables.in_folder(spark, data_dir)
    screener = Screening(tables, traffic=tables.traffic)
    return to_report_rows(
        screener.invalid_documents(tables.transactions, [BAD_PASSPORT])
    )


def expired_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2: flag successful transactions on an expired account or with an expired passport."""
    tables = Tables.in_folder(spark, data_dir)
    screener = Screening(tables, traffic=tables.traffic)
    return to_report_rows(
        screener.invalid_documents(tables.transactions, [EXPIRED_ACCOUNT])
    )


def multi_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3: flag successful transactions on one card in different cities within an hour."""
    tables = Tables.in_folder(spark, data_dir)
    return to_report_rows(Screening(tables).multi_city(tables.transactions))


def amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 4: flag a success that follows three rejects on the same account.

    The four attempts must have decreasing amounts and span less than 20 minutes.
    """
    tables = Tables.in_folder(spark, data_dir)
    return to_report_rows(Screening(tables).amount_probing(tables.transactions))


def nightly_report(
    spark: SparkSession, data_dir: str, report_date: date = LAST_LOADED_DATE
) -> DataFrame:
    """Publish the report for ``report_date`` using all four rules and return the stored rows."""
    warehouse = create_working_copy(spark, data_dir)
    publish_report(warehouse, report_date)
    return read_report(warehouse)


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report for every date in the warehouse in one job and return the stored rows."""
    warehouse = create_working_copy(spark, data_dir)
    rebuild_report(warehouse)
    return read_report(warehouse)


def legacy_bad_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule 1 over all owner versions, to reconcile with reports already issued."""
    return legacy.bad_passport(Tables.in_folder(spark, data_dir))


def legacy_expired_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule 2 over all owner versions, to reconcile with reports already issued."""
    return legacy.expired_account(Tables.in_folder(spark, data_dir))


def legacy_multi_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule 3 grouped by transaction ID and day, to reconcile with reports already issued."""
    return legacy.multi_city(Tables.in_folder(spark, data_dir))


def legacy_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule 4 with owners as of midnight each day, to reconcile with reports already issued."""
    return legacy.amount_probing(Tables.in_folder(spark, data_dir))


def report_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose hits differ between the legacy and point-in-time owner joins."""
    return legacy.find_parity_mismatches(Tables.in_folder(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit count, distinct passport count and hit rate for each day and rule."""
    tables = Tables.in_folder(spark, data_dir)
    hits = Screening(tables, columns=["trans_date"]).all_hits(tables.transactions)
    return desk.daily_summary(hits, tables.transactions)


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits into cases, so that an investigator calls each person once per incident."""
    tables = Tables.in_folder(spark, data_dir)
    screener = Screening(tables, columns=["trans_id", "trans_date"])
    return desk.cases(screener.all_hits(tables.transactions))


def top_terminals(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` terminals in each city by number of reported transactions."""
    tables = Tables.in_folder(spark, data_dir)
    hits = Screening(tables).all_hits(
        tables.transactions, tie_break=["card_num", "terminal"]
    )
    return desk.top_terminals(hits, tables, top_n)


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule against fraud desk labels, counting confirmed alerts and missed fraud."""
    tables = Tables.in_folder(spark, data_dir)
    hits = Screening(tables, columns=["trans_id"]).all_hits(tables.transactions)
    return desk.build_rule_scorecard(
        hits, tables.transactions, tables.read(FRAUD_LABELS)
    )


def backdated_rescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescreen past transactions against backdated blacklist entries, which the load skips."""
    entries = read_blacklist(read_packed_workbooks(spark, data_dir, BLACKLIST))
    return desk.rescreen_transactions(
        Tables.in_folder(spark, data_dir), backdated_entries(entries)
    )


def city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transactions whose card was used in multiple cities in the trailing hour.

    ``move_span`` is the shortest lookback, in seconds, that covers two cities.
    """
    tables = Tables.in_folder(spark, data_dir)
    moves = cities.card_moves(tables.transactions, tables.terminals).filter(
        "city_changed"
    )
    return moves.select("trans_id", "trans_date", "card_num", "city", "move_span")


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the card's distinct cities over the trailing hour for each successful transaction."""
    tables = Tables.in_folder(spark, data_dir)
    return cities.city_counts(tables.transactions, tables.terminals).selectExpr(
        "trans_id",
        "trans_date",
        "card_num",
        "city",
        "n_cities",
        "n_cities >= 2 AS city_changed",
    )


def window_sweep(
    spark: SparkSession,
    data_dir: str,
    window_lengths: tuple[int, ...] = (300, 900, 1800, 3600, 7200, 21600),
) -> DataFrame:
    """Backtest the multi-city rule, counting daily alerts for each window length in seconds."""
    tables = Tables.in_folder(spark, data_dir)
    return cities.sweep_window_lengths(
        tables.transactions, tables.terminals, window_lengths
    )


def city_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each multi-city alert with the card's latest transaction in a different city."""
    tables = Tables.in_folder(spark, data_dir)
    return cities.with_other_city_evidence(tables.transactions, tables.terminals)


def late_arrival_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-city hits that the nightly report missed because of late-arriving rows."""
    tables = Tables.in_folder(spark, data_dir)
    return cities.find_late_arrival_hits(tables.transactions, tables.terminals)


def previous_attempts(
    spark: SparkSession, data_dir: str, num_lags: int = 3
) -> DataFrame:
    """Return each transaction with the results and amounts of its account's previous attempts."""
    tables = Tables.in_folder(spark, data_dir)
    return attempts.with_previous_attempts(
        tables.transactions, tables.cards, num_lags
    ).select(
        "account_num",
        "trans_id",
        "trans_date",
        "oper_result",
        "amt",
        *attempts.build_attempt_lag_specs(num_lags)
    )


def probing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maximal runs of rejects with decreasing amounts, whether or not a success follows."""
    tables = Tables.in_folder(spark, data_dir)
    return attempts.find_probing_runs(tables.transactions, tables.cards)
