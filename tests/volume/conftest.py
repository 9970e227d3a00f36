"""Fixtures for volume tests: synthetic tables with two fraudulent cards and forty normal ones."""

from unittest.mock import Mock

import pytest

from cardhouse.operators.skew import MAX_GROUP_ROWS
from tests.support import SECOND, parse_time, make_transaction, version, write_tables


@pytest.fixture
def quiet_dir(tmp_path, configure):
    """Write enough rows to trigger the high-volume path. Both fraud patterns span midnight."""
    configure(MAX_GROUP_ROWS, 100)
    start = parse_time("02-10 23:58")
    normal_cards = [f"quiet {index}" for index in range(40)]
    rows = [
        make_transaction(f"{card}-{n}", start + SECOND * 600 * n, card_num=card)
        for card in normal_cards
        for n in range(5)
    ]
    rows.append(make_transaction("left", start, card_num="trip"))
    rows.append(
        make_transaction(
            "arrived", start + SECOND * 3600, card_num="trip", terminal="south"
        )
    )
    for n, result in enumerate(["REJECT", "REJECT", "REJECT", "SUCCESS"]):
        timestamp = start + SECOND * 399 * n
        rows.append(
            make_transaction(
                f"try {n}", timestamp, 400 - n, card_num="probe", oper_result=result
            )
        )
    names = [*normal_cards, "trip", "probe"]
    return write_tables(
        tmp_path / "tables",
        fact_transactions=rows,
        dim_cards_hist=[version(card_num=name, account_num=name) for name in names],
        dim_accounts_hist=[version(account_num=name, client=name) for name in names],
        dim_clients_hist=[version(client_id=name, passport_num=name) for name in names]
        * 2,
        dim_terminals_hist=[
            version(terminal_id=t, terminal_city=t) for t in ("north", "south")
        ],
    )


@pytest.fixture
def spy(monkeypatch):
    """Provide a helper that records calls to a module's function while still executing it."""

    def install_spy(module, name):
        function_spy = Mock(wraps=getattr(module, name))
        monkeypatch.setattr(module, name, function_spy)
        return function_spy

    return install_spy
