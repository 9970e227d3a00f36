"""Tests for streaming jobs across micro-batches, with a helper to inject post-write failures."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from cardhouse import schemas
from cardhouse.sources.tables import Tables
from cardhouse.streaming import patterns
from cardhouse.streaming.base import Feed
from cardhouse.streaming.monitor import FeedMonitor
from tests.support import (
    parse_time,
    to_multiset,
    make_df,
    make_transaction,
    version,
    write_tables,
)

BATCH_BOUNDARIES = [
    "2000-01-01",
    "2024-02-27",
    "2024-02-28",
    "2024-03-01",
    "2100-01-01",
]
LATE_TRANSACTIONS_SQL = "FROM fact_transactions WHERE batch_date - trans_date::DATE > 3"


def drain_with_failure(job, stream):
    """Fail a micro-batch between its writes and its commit, then restart so Spark replays it."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise ConnectionError("lost before the commit")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "process", process_then_fail)
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            job.drain(stream)
    job.drain(stream)


def test_late_row_retracts_alert(spark, tmp_path):
    cards = [version(card_num="card", account_num="account")]
    tables = Tables.in_folder(
        spark, write_tables(tmp_path / "tables", dim_cards_hist=cards)
    )
    job = patterns.ProbingAlerts(spark, str(tmp_path / "job"), tables.cards)
    feed = Feed(spark, str(tmp_path / "feed"), schemas.TRANSACTION_FEED)

    def publish_and_get_alerts(*rows):
        feed.publish(make_df(spark, schemas.TRANSACTION_FEED, rows))
        job.drain(feed.stream())
        return [alert.trans_id for alert in job.results().collect()]

    rejects = [
        make_transaction(
            "r", parse_time(f"02-01 23:5{n}"), 900 - n, oper_result="REJECT"
        )
        for n in range(3)
    ]
    assert publish_and_get_alerts(*rejects) == []
    assert publish_and_get_alerts(
        make_transaction("paid", parse_time("02-02 00:01"))
    ) == ["paid"]
    assert (
        publish_and_get_alerts(
            make_transaction("between", parse_time("02-01 23:59"), 5000)
        )
        == []
    )


def test_new_row_recomputes_only_affected_key_and_hours(spark, tmp_path, monkeypatch):
    job = patterns.RejectRetries(spark, str(tmp_path))
    timestamps = {
        "old": parse_time("01-01 12:00"),
        "morning": parse_time("02-01 06:00"),
        "noon": parse_time("02-01 12:00"),
    }
    rejects = [
        make_transaction(
            f"{card} {name}", timestamp, card_num=card, oper_result="REJECT"
        )
        for card in "ab"
        for name, timestamp in timestamps.items()
    ]
    job.process(make_df(spark, schemas.TRANSACTION_FEED, rejects), 0)
    search_spy = Mock(wraps=job._search)
    monkeypatch.setattr(job, "_search", search_spy)
    retry = make_transaction("retry", parse_time("02-01 12:01"), card_num="a")
    job.process(make_df(spark, schemas.TRANSACTION_FEED, [retry]), 1)

    assert to_multiset(search_spy.call_args.args[0].select("trans_id")) == to_multiset(
        [["a noon"], ["retry"]]
    )
    revisions_df = (
        job.revisions().filter("batch_id = 1").select("reject_id", "retry_id", "copies")
    )
    assert to_multiset(revisions_df) == to_multiset(
        [("a noon", None, -1), ("a noon", "retry", 1)]
    )
    assert job.expired_days(date(2024, 2, 1)) == [date(2024, 1, 1)]


def test_monitor_counts_late_arriving_rows(spark, tmp_path):
    job = FeedMonitor(spark, str(tmp_path / "job"))
    feed = Feed(spark, str(tmp_path / "feed"), schemas.TRANSACTION_FEED)
    for day in ("02-10", "02-14", "02-10"):
        feed.publish(
            make_df(
                spark,
                schemas.TRANSACTION_FEED,
                [make_transaction("1", parse_time(day))],
            )
        )
        job.drain(feed.stream())
    assert {row.batch_date.day: row.n_rows for row in job.results().collect()} == {
        10: 2,
        14: 1,
    }
