"""Test that a catch-up run recomputes a dimension's timelines only after a merge changes it."""

from datetime import date
from pathlib import Path

from cardhouse import schemas
from cardhouse.operators import history
from cardhouse.plans.nightly import NightlyJob
from cardhouse.plans.report import read_report
from cardhouse.queries.common import get_snapshot_source, create_working_copy
from cardhouse.runtime import scratch_scope
from cardhouse.sources.drop import DropFolder
from cardhouse.warehouse.kept import HistoryCache
from tests.support import (
    SECOND,
    parse_time,
    to_multiset,
    make_df,
    version,
    write_tables,
)


def test_only_changed_histories_are_recomputed(spark, spy, monkeypatch, tmp_path):
    # Passport numbers are synthetic test data.
    expired_fields = {"valid_to": date(2020, 1, 1), "client": "C"}
    base_dir = write_tables(
        tmp_path / "base",
        dim_cards_hist=[version(card_num="K", account_num="A")] * 2,
        dim_accounts_hist=[version(account_num="A", **expired_fields)],
        dim_clients_hist=[version(client_id="C")],
        src_cards=[{"card_num": "K", "account": "A"}, {"account": "A"}],
        src_accounts=[{"account": "A", **expired_fields}],
        src_clients=[{"client_id": "C"}],
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for day in "12":
        lines = [
            f"{day};2024-03-0{day} 10:00:00;1;{card};PAYMENT;SUCCESS;T"
            for card in ("K", "")
        ]
        (inbox / f"transactions_0{day}032024.txt").write_text(
            "\n".join(["header", *lines])
        )
    source = get_snapshot_source(spark, base_dir)
    updated_client = {
        "client_id": "C",
        "passport_num": "new",
        "update_dt": parse_time("03-02"),
    }
    client_batches = iter([[], [updated_client]])
    original_changes = source.changes

    def fake_changes(dimension, since):
        if dimension is schemas.CLIENTS:
            return make_df(spark, dimension.staged_changes, next(client_batches))
        return original_changes(dimension, since)

    monkeypatch.setattr(source, "changes", fake_changes)
    warehouse = create_working_copy(spark, base_dir)
    timeline_spy = spy(history, "_winning_periods")
    NightlyJob(warehouse, DropFolder(spark, str(inbox)), source).catch_up()

    report_df = read_report(warehouse).select("trans_id", "passport", "event_type")
    assert to_multiset(report_df) == to_multiset([("1", None, "2"), ("2", "new", "2")])
    keys = [call.args[1] for call in timeline_spy.call_args_list]
    assert [keys.count(key) for key in ("card_num", "account_num", "client_id")] == [
        2,
        1,
        2,
    ]


def test_skewed_history_timeline_is_cached_until_released(spark, tmp_path):
    start_times = [parse_time("02-01") + SECOND * 60 * minute for minute in range(600)]
    rows = [version(start, start + SECOND * 59, card_num="K") for start in start_times]
    warehouse = create_working_copy(spark, write_tables(tmp_path, dim_cards_hist=rows))
    cache = HistoryCache()
    with scratch_scope():
        files = cache.among(warehouse.tables()).cards.timeline().rows.inputFiles()

    timeline = cache.among(warehouse.tables()).cards.timeline()
    assert (
        timeline.crowded
        and timeline.rows.inputFiles() == files
        and timeline.rows.count() == len(rows)
    )
    cache.release()
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)
