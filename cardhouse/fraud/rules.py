"""The four fraud rules. Each evaluates a transaction against its owner as of transaction time."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.fraud.attempts import (
    ATTEMPT_ORDER,
    PROBING_REJECTS,
    PROBING_SECONDS,
    find_probing_successes,
)
from cardhouse.fraud.cities import (
    TRAVEL_SECONDS,
    card_moves,
    filter_card_successes,
    build_city_timeline,
    find_multi_city_slots,
    prefilter_by_slots,
)
from cardhouse.fraud.owners import Owners, get_blacklisted_passports
from cardhouse.operators.days import get_max_timestamp, filter_by_days
from cardhouse.operators.periods import Periods, intersect, join_at, join_chain
from cardhouse.operators.rows import union_all
from cardhouse.operators.sieve import apply_bloom_filter
from cardhouse.operators.skew import Traffic
from cardhouse.runtime import run_concurrently, materialize
from cardhouse.schemas import HIT, TRANSACTION
from cardhouse.sources.tables import Tables

# The event type under which each rule appears in the report.
BAD_PASSPORT = "1"
EXPIRED_ACCOUNT = "2"
MULTI_CITY = "3"
AMOUNT_PROBING = "4"

DOCUMENT_RULES = (BAD_PASSPORT, EXPIRED_ACCOUNT)
RULES = (*DOCUMENT_RULES, MULTI_CITY, AMOUNT_PROBING)

# The date column each document rule checks in addition to the passport expiry.
_TESTED_DATE = {BAD_PASSPORT: "blocked_from", EXPIRED_ACCOUNT: "valid_to"}


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the two pattern rules: multi-city and amount probing."""

    travel_seconds: int = TRAVEL_SECONDS
    probing_seconds: int = PROBING_SECONDS
    probing_rejects: int = PROBING_REJECTS

    @property
    def lookback(self) -> int:
        """The longest lookback window of the pattern rules, in seconds."""
        return max(self.travel_seconds, self.probing_seconds)


@dataclass(frozen=True)
class RuleCandidates:
    """Prefiltered inputs shared across implementations of the document and multi-city rules.

    Attributes:
        latest: The latest transaction timestamp.
        owners: Histories that are complete for each card with a suspect document up to ``latest``.
        successes: A superset of the successful transactions on those cards.
        slots: A superset of the ``find_multi_city_slots`` result; None in light traffic.
        sightings: A superset of the successful transactions kept by ``prefilter_by_slots``.
    """

    latest: Column
    owners: Owners
    successes: DataFrame
    slots: DataFrame | None
    sightings: DataFrame


class Screening:
    """Applies the rules to transactions, using one snapshot of the histories and the blacklist.

    Every rule returns *hits*: the transaction's ``columns`` with ``passport``, ``fio``, ``phone``
    and the rule's ``event_type``, once for each transaction row that violates it.

    Args:
        traffic: Identifies the hot keys for all rules. Defaults to the stored transactions'
            traffic, whose ``outline`` is then cached for the first pass of both pattern rules.
        columns: Transaction columns to include in each hit. The pattern rules materialize
            intermediate results, so a later ``select`` would not prune columns from their shuffles.
    """

    def __init__(
        self,
        tables: Tables,
        thresholds: Thresholds = Thresholds(),
        traffic: Traffic | None = None,
        columns: Sequence[str] = tuple(TRANSACTION),
    ):
        self._tables = tables
        self._thresholds = thresholds
        self._columns = columns
        self._traffic = traffic or tables.traffic
        profile_traffic = traffic.is_light if traffic else self._traffic.keep_outline
        jobs = [partial(Owners, tables), profile_traffic]
        self._owners, _ = run_concurrently(tables.cards.rows.sparkSession, jobs)

    def suspect_owners(self, latest: Column) -> Owners:
        """Return ``Owners.of_suspects`` up to ``latest``, or all owners in light traffic."""
        if self._traffic.is_light():
            return self._owners
        return self._owners.of_suspects(self._tables.blacklist, latest)

    def invalid_documents(
        self,
        transactions: DataFrame,
        rules: Sequence[str] = DOCUMENT_RULES,
        shortlist: RuleCandidates | None = None,
    ) -> DataFrame:
        """Flag successful transactions with a bad passport or expired account. Supports streaming.

        * ``BAD_PASSPORT``: the passport has expired or is blacklisted.
        * ``EXPIRED_ACCOUNT``: the account or the passport has expired.

        The expiry day itself counts as expired. Each card's suspect periods are computed from the
        histories alone, then matched to the transactions in a single join.
        """
        if unknown := [rule for rule in rules if rule not in DOCUMENT_RULES]:
            raise ValueError(f"Not a rule on documents: {unknown[0]!r}")
        if shortlist:
            transactions, owners, latest = (
                shortlist.successes,
                shortlist.owners,
                shortlist.latest,
            )
        elif transactions.isStreaming:
            owners, latest = self._owners, None
        else:
            latest = get_max_timestamp(transactions)
            owners = self.suspect_owners(latest)
        if len(rules) > 1:
            owners.store()
        holders = self._expiring_holders(owners, rules, latest)
        rule_periods = [self._suspect_periods(owners, holders, rule) for rule in rules]
        suspects = union_all(periods.rows for periods in rule_periods)
        if latest is not None:
            suspects = suspects.filter(F.col("valid_from") <= latest)
        suspect_periods = Periods(
            materialize(suspects),
            "card_num",
            any(periods.crowded for periods in rule_periods),
        )
        successes = prefilter_suspect_successes(
            transactions, suspect_periods.rows, self._traffic
        )
        hits = join_at(successes, suspect_periods, "card_num", traffic=self._traffic)
        return self._hits(hits, F.col("event_type"))

    def multi_city(
        self, transactions: DataFrame, slots: DataFrame | None = None
    ) -> DataFrame:
        """Flag successful transactions on a card used in two cities within the travel window.

        Args:
            slots: The ``find_multi_city_slots`` result for these transactions, if precomputed.
        """
        terminals = self._tables.terminals
        window_seconds = self._thresholds.travel_seconds
        if slots is None and not self._traffic.is_light():
            terminals.store_timeline(deleted=False)
            slots = find_multi_city_slots(
                transactions,
                build_city_timeline(terminals),
                window_seconds,
                self._traffic,
            )
        if slots is not None:
            transactions = prefilter_by_slots(transactions, slots, window_seconds)
        candidates = self._narrowed(transactions, "oper_result", "terminal")
        moves = card_moves(candidates, terminals, window_seconds, self._traffic)
        flagged, owners = self._with_owners(
            self._narrowed(moves.filter("city_changed"))
        )
        links = {"card_num": owners.issued_card} | owners.identity_links(backdate=True)
        return self._hits(
            join_chain(flagged, links, traffic=self._traffic), F.lit(MULTI_CITY)
        )

    def amount_probing(
        self, transactions: DataFrame, tie_break: Sequence[str] = ()
    ) -> DataFrame:
        """Flag successful transactions that follow consecutive rejects of decreasing amounts.

        Attempts are sequenced per account. Hits are kept even if the account has no client.
        """
        thresholds = self._thresholds
        flagged = find_probing_successes(
            self._narrowed(transactions, *ATTEMPT_ORDER, *tie_break),
            self._tables.cards,
            thresholds.probing_rejects,
            thresholds.probing_seconds,
            tie_break,
            self._traffic,
            self._traffic.outline(transactions),
        )
        flagged, owners = self._with_owners(self._narrowed(flagged, "account_num"))
        enriched = join_chain(
            flagged, owners.identity_links(backdate=False), how="left"
        )
        return self._hits(enriched, F.lit(AMOUNT_PROBING))

    def all_hits(
        self,
        transactions: DataFrame,
        tie_break: Sequence[str] = (),
        shortlist: RuleCandidates | None = None,
    ) -> DataFrame:
        """Return the hits of all four rules, forwarding the relevant arguments to each."""
        city_candidates = shortlist.sightings if shortlist else transactions
        return self._together(
            lambda: self.invalid_documents(transactions, shortlist=shortlist),
            lambda: self.multi_city(
                city_candidates, shortlist.slots if shortlist else None
            ),
            lambda: self.amount_probing(transactions, tie_break),
        )

    def nightly_hits(
        self, incoming: DataFrame, stored: DataFrame, days: Collection[date]
    ) -> DataFrame:
        """Return a nightly run's hits: document rules on incoming rows, pattern rules on full days.

        Late-arriving rows are therefore screened on arrival, and a pattern may start before the
        day of its hit.

        Args:
            stored: Transactions covering at least ``days`` and their lookback windows.
        """
        rows_with_lookback = filter_by_days(stored, days, self._thresholds.lookback)
        return self._together(
            lambda: self.invalid_documents(incoming),
            lambda: filter_by_days(self.multi_city(rows_with_lookback), days),
            lambda: filter_by_days(self.amount_probing(rows_with_lookback), days),
        )

    def _together(self, *rules: Callable[[], DataFrame]) -> DataFrame:
        if self._traffic.is_light():
            self._owners.store()
        return union_all(run_concurrently(self._tables.cards.rows.sparkSession, rules))

    def _narrowed(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the hit columns, card number, timestamp and ``extra_cols`` for the next step."""
        return rows.select(
            *dict.fromkeys([*self._columns, "card_num", "trans_date", *extra_cols])
        )

    def _hits(self, rows: DataFrame, rule: Column) -> DataFrame:
        return rows.select(
            *self._columns, "passport", "fio", "phone", rule.alias("event_type")
        )

    def _with_owners(self, flagged: DataFrame) -> tuple[DataFrame, Owners]:
        """Return the rows and the owner timelines, pruned to the rows' cards in heavy traffic."""
        if self._traffic.is_light():
            return flagged, self._owners
        materialized = materialize(flagged)
        return materialized, self._owners.of_cards(materialized)

    def _expiring_holders(
        self, owners: Owners, rules: Sequence[str], latest: Column | None
    ) -> Periods:
        """Return holders who violate any of the rules by ``latest``, joining once for all rules."""
        holders = owners.holder
        if BAD_PASSPORT in rules:
            blacklisted = get_blacklisted_passports(self._tables.blacklist)
            same_passport = F.expr("passport = passport_num")
            holders = holders.transform(
                lambda rows: rows.join(blacklisted, same_passport, "left")
            )
        cutoff = (
            F.col("valid_until") if latest is None else F.least("valid_until", latest)
        )
        holders = holders.transform(
            lambda rows: rows.filter(F.expr(_build_expiry_sql(rules)) <= cutoff)
        )
        return holders.transform(materialize) if len(rules) > 1 else holders

    def _suspect_periods(self, owners: Owners, holders: Periods, rule: str) -> Periods:
        cards = owners.any_card if rule == BAD_PASSPORT else owners.issued_card

        def clip_start_to_expiry(rows: DataFrame) -> DataFrame:
            expiry_sql = _build_expiry_sql([rule])
            return rows.filter(f"{expiry_sql} <= valid_until").selectExpr(
                "account_num",
                "passport",
                "fio",
                "phone",
                f"'{rule}' AS event_type",
                f"greatest(valid_from, {expiry_sql}) AS valid_from",
                "valid_until",
            )

        return intersect(cards, holders.transform(clip_start_to_expiry), "account_num")


def prefilter_suspect_successes(
    transactions: DataFrame, suspects: DataFrame, traffic: Traffic
) -> DataFrame:
    """Return a superset of the successful transactions on the cards in ``suspects``.

    In heavy traffic, a Bloom filter drops most other cards; in light traffic, all cards are kept.
    """
    successes = filter_card_successes(transactions)
    if traffic.is_light():
        return successes
    return apply_bloom_filter(successes, ["card_num"], suspects.select("card_num"))


def to_report_rows(hits: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Project hits to the report schema, followed by any ``extra_cols``."""
    return hits.withColumn("event_dt", F.col("trans_date")).select(*HIT, *extra_cols)


def _build_expiry_sql(rules: Sequence[str]) -> str:
    """Build SQL for the earliest time at which a holder violates any of these document rules."""
    date_cols = ", ".join(_TESTED_DATE[rule] for rule in rules)
    return f"CAST(least(passport_valid_to, {date_cols}) AS TIMESTAMP_NTZ)"
