"""Point-in-time card ownership."""

from copy import copy
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.text import full_name
from cardhouse.functions.time import truncate_to_day
from cardhouse.operators.history import History
from cardhouse.operators.periods import Periods, intersect
from cardhouse.operators.sieve import apply_bloom_filter
from cardhouse.runtime import run_concurrently
from cardhouse.sources.tables import Tables


def client_identity_columns() -> list[Column]:
    """Return the report columns that identify a client: ``passport``, ``fio`` and ``phone``."""
    return [
        F.expr("passport_num AS passport"),
        full_name().alias("fio"),
        F.col("phone"),
    ]


class Owners:
    """Timelines that link a card to its account and client."""

    def __init__(self, tables: Tables):
        self.cards = tables.cards
        self.accounts = tables.accounts
        self.clients = tables.clients
        self._spark = tables.cards.rows.sparkSession
        # Every timeline needs this skew check, and it is faster to run all three concurrently.
        run_concurrently(
            self._spark, (history.is_crowded for history in self._histories)
        )

    def store(self) -> None:
        """Materialize all timelines concurrently so that multiple rules can reuse them."""
        jobs = [history.store_timeline for history in self._histories]
        jobs.append(partial(self.cards.store_timeline, deleted=False))
        run_concurrently(self._spark, jobs)

    def of_cards(self, df: DataFrame) -> "Owners":
        """Prune the histories to the ``card_num`` values in ``df``. Other cards may have gaps."""
        pruned = copy(self)
        pruned.cards = self.cards.narrowed(df.select("card_num")).copied()
        pruned.accounts = self.accounts.narrowed(
            pruned.cards.rows.select("account_num")
        ).copied()
        pruned.clients = self.clients.narrowed(pruned.accounts.rows.select("client"))
        return pruned

    def of_suspects(self, blacklist: DataFrame, cutoff: Column) -> "Owners":
        """Prune the histories to suspect cards using ``of_cards``.

        A card is suspect if it was ever linked to a blacklisted passport, or to a passport or
        account that expires at or before ``cutoff``.
        """
        clients = self.clients.rows
        accounts = self.accounts.rows
        blacklisted = apply_bloom_filter(
            clients, ["passport_num"], blacklist.select("passport_num")
        )
        suspect_clients = blacklisted.union(
            clients.filter(truncate_to_day("passport_valid_to") <= cutoff)
        )
        linked_accounts = apply_bloom_filter(
            accounts, ["client"], suspect_clients.select("client_id")
        )
        suspect_accounts = linked_accounts.union(
            accounts.filter(truncate_to_day("valid_to") <= cutoff)
        ).select("account_num")
        return self.of_cards(
            apply_bloom_filter(self.cards.rows, ["account_num"], suspect_accounts)
        )

    @property
    def any_card(self) -> Periods:
        """Card-to-account timeline, including deleted periods, with the first version backdated."""
        return self.cards.timeline("account_num", backdate=True)

    @property
    def issued_card(self) -> Periods:
        """Card-to-account timeline, limited to periods in which the card exists."""
        return self.cards.timeline("account_num", deleted=False)

    @property
    def holder(self) -> Periods:
        """Account-to-client timeline with both expiry dates. First versions are backdated."""
        accounts = self.accounts.timeline("client", "valid_to", backdate=True)
        clients = self.clients.timeline(
            *client_identity_columns(), "passport_valid_to", backdate=True
        )
        return intersect(accounts, clients, "client")

    def identity_links(self, *, backdate: bool) -> dict[str, Periods]:
        """Return the ``join_chain`` links from an account to its ``client_identity_columns``."""
        return {
            "account_num": self.accounts.timeline("client", backdate=backdate),
            "client": self.clients.timeline(
                *client_identity_columns(), backdate=backdate
            ),
        }

    @property
    def _histories(self) -> tuple[History, ...]:
        return self.cards, self.accounts, self.clients


def get_blacklisted_passports(blacklist: DataFrame) -> DataFrame:
    """Return each passport's entry count (``n_entries``) and earliest date (``blocked_from``)."""
    return blacklist.groupBy("passport_num").agg(
        F.count("*").alias("n_entries"), F.min("entry_dt").alias("blocked_from")
    )
