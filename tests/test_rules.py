"""Boundary tests for the fraud rules, using synthetic clients and hand-computed results."""

from datetime import date

import pytest

from cardhouse.fraud import legacy
from cardhouse.fraud.rules import BAD_PASSPORT, Screening, Thresholds
from cardhouse.plans.report import publish_report, read_report, rebuild_report
from cardhouse.schemas import REPORT
from cardhouse.sources.tables import Tables
from cardhouse.warehouse.store import Warehouse
from tests.support import (
    SECOND,
    parse_time,
    to_multiset,
    make_transaction,
    version,
    write_tables,
)

NOON = parse_time("02-10 12:00")
EXPIRY = date(2024, 2, 10)
# Falls in New York's DST gap, which must not affect timezone-naive timestamps.
DST_GAP_TIME = parse_time("03-10 02:30")


def probe(card, gaps, amounts=(400, 300, 200, 100), start=NOON, cards=None):
    """Build rejects followed by a success with ID ``card``, spaced ``gaps`` seconds apart."""
    timestamps = [start + SECOND * sum(gaps[:index]) for index in range(len(gaps) + 1)]
    rows = [
        make_transaction(
            f"{card}-{amount}",
            timestamp,
            amount,
            card_num=card_num,
            oper_result="REJECT",
        )
        for timestamp, amount, card_num in zip(
            timestamps, amounts, cards or [card] * len(timestamps)
        )
    ]
    return [*rows[:-1], rows[-1] | {"trans_id": card, "oper_result": "SUCCESS"}]


def trip(card, gap, start=NOON, **first_overrides):
    """Build a success at "north" and, ``gap`` seconds later, one at "south" with ID ``card``."""
    return [
        make_transaction(
            f"{card}-first", start, **{"card_num": card, **first_overrides}
        ),
        make_transaction(card, start + SECOND * gap, card_num=card, terminal="south"),
    ]


TRANSACTIONS = [
    make_transaction("on expiry day", parse_time("02-10"), card_num="old passport"),
    make_transaction(
        "before expiry day", parse_time("02-10") - SECOND, card_num="old passport"
    ),
    make_transaction("rejected", NOON, card_num="listed", oper_result="REJECT"),
    *[make_transaction("listed", NOON, card_num="listed")] * 2,
    make_transaction("old account", NOON, card_num="old account"),
    make_transaction("deleted card", NOON, card_num="deleted card"),
    make_transaction("deleted client", NOON, card_num="deleted client"),
    make_transaction("before first version", NOON, card_num="before first version"),
    *trip("one hour", 3600),
    *trip("over an hour", 3601),
    *trip("same second", 0),
    *trip("over midnight", 1800, parse_time("02-09 23:40")),
    *trip("over skipped hour", 3700, DST_GAP_TIME),
    *trip("reject first", 60, oper_result="REJECT"),
    *trip("other card", 60, card_num="spare"),
    *trip("then unknown", 60),
    make_transaction(
        "unknown terminal", NOON + SECOND * 90, card_num="then unknown", terminal="?"
    ),
    *probe("probe", [400, 400, 399]),
    *probe("slow probe", [400, 400, 400]),
    *probe("equal amounts", [1, 1, 1], (400, 300, 300, 100)),
    *probe("two rejects", [1, 1]),
    *probe("night probe", [60, 60, 60], start=parse_time("02-09 23:58")),
    *probe("two cards", [1, 1, 1], cards=["two cards", "twin"] * 2),
    *probe("no client", [1, 1, 1]),
]

EXPECTED = {
    "on expiry day": "12",
    "listed": "11",
    "old account": "2",
    "deleted card": "1",
    "deleted client": "12",
    "before first version": "12",
    "one hour": "3",
    "same second": "3",
    "same second-first": "3",
    "over midnight": "3",
    "then unknown": "3",
    "unknown terminal": "3",
    "probe": "4",
    "night probe": "4",
    "two cards": "4",
    "no client": "4",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    names = {row["card_num"] for row in TRANSACTIONS}
    cards = {name: version(card_num=name, account_num=name) for name in names}
    accounts = {name: version(account_num=name, client=name) for name in names}
    client_fields = {
        "last_name": "Ost",
        "first_name": "Ann",
        "patronymic": "Bo",
        "phone": "1",
    }
    clients = {
        name: version(client_id=name, passport_num=name, **client_fields)
        for name in names
    }
    for name in (
        "old passport",
        "deleted card",
        "deleted client",
        "before first version",
    ):
        clients[name]["passport_valid_to"] = EXPIRY
    accounts["old account"]["valid_to"] = EXPIRY
    cards["deleted card"]["deleted_flg"] = clients["deleted client"]["deleted_flg"] = (
        "Y"
    )
    clients["before first version"]["effective_from"] = parse_time("02-20")
    clients["listed"]["patronymic"] = None
    cards["twin"]["account_num"] = "two cards"
    del clients["no client"]
    return write_tables(
        tmp_path_factory.mktemp("rules"),
        fact_transactions=TRANSACTIONS,
        fact_blacklist=[{"passport_num": "listed", "entry_dt": EXPIRY}] * 3,
        dim_cards_hist=cards.values(),
        dim_accounts_hist=accounts.values(),
        dim_clients_hist=[*clients.values(), clients["listed"]],
        dim_terminals_hist=[
            version(terminal_id=n, terminal_city=n) for n in ("north", "south")
        ],
    )


@pytest.fixture(scope="module")
def hits(spark, data_dir):
    tables = Tables.in_folder(spark, data_dir)
    return Screening(tables).all_hits(tables.transactions).collect()


@pytest.mark.parametrize(
    "name", sorted({row["trans_id"].split("-")[0] for row in TRANSACTIONS})
)
def test_transaction_triggers_expected_rules(hits, name):
    event_types = sorted(hit.event_type for hit in hits if hit.trans_id == name)
    assert event_types == list(EXPECTED.get(name, ""))


def test_only_expected_transactions_are_flagged(hits):
    assert {hit.trans_id for hit in hits} == set(EXPECTED)


def test_hits_include_client_details(hits):
    client_details = {hit.trans_id: (hit.passport, hit.fio, hit.phone) for hit in hits}
    assert client_details["probe"] == ("probe", "Ost Ann Bo", "1")
    assert client_details["listed"] == ("listed", None, "1")
    assert client_details["no client"] == (None, None, None)


def test_thresholds_are_configurable(spark, data_dir):
    tables = Tables.in_folder(spark, data_dir)
    screener = Screening(
        tables, Thresholds(3601, probing_seconds=1201, probing_rejects=2)
    )
    flagged_ids = {
        hit.trans_id for hit in screener.all_hits(tables.transactions).collect()
    }
    assert flagged_ids - set(EXPECTED) == {"over an hour", "slow probe", "two rejects"}


def test_legacy_multi_city_excludes_null_cards_from_city_count(spark, tmp_path):
    rows = [
        make_transaction("cardless", NOON),
        make_transaction("cardless", NOON, card_num=None, terminal="south"),
        make_transaction("two cards", parse_time("02-11")),
        make_transaction(
            "two cards", parse_time("02-11"), card_num="other", terminal="south"
        ),
    ]
    tables_dir = write_tables(
        tmp_path,
        fact_transactions=rows,
        dim_cards_hist=[version(card_num="card", account_num="A")],
        dim_accounts_hist=[version(account_num="A", client="C")],
        dim_clients_hist=[version(client_id="C")],
        dim_terminals_hist=[
            version(terminal_id=t, terminal_city=t) for t in ("north", "south")
        ],
    )
    hits = legacy.multi_city(Tables.in_folder(spark, tables_dir)).collect()
    assert [hit.trans_id for hit in hits] == ["two cards"]


def test_invalid_documents_rejects_unknown_rule(spark, data_dir):
    tables = Tables.in_folder(spark, data_dir)
    with pytest.raises(ValueError, match="Not a rule"):
        Screening(tables).invalid_documents(tables.transactions, [BAD_PASSPORT, "3"])


def test_republishing_date_overwrites_only_its_partition(spark, data_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), base=data_dir)
    rebuild_report(warehouse, Thresholds(travel_seconds=3700))
    before = to_multiset(read_report(warehouse).select("trans_id"))
    publish_report(warehouse, EXPIRY)

    after = to_multiset(read_report(warehouse).select("trans_id"))
    assert after == before - to_multiset([("over an hour",)])
    assert ("over skipped hour",) in after
    report_rows = warehouse[REPORT].read([EXPIRY]).collect()
    assert [row.event_dt for row in report_rows] == sorted(
        row.event_dt for row in report_rows
    )
