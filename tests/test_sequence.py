"""Tests for lags over a hot key with tied and unevenly distributed timestamps."""

from random import Random

import pytest

from cardhouse.fraud.attempts import detect_account_skew
from cardhouse.operators.sequence import SkewProfile, with_lags
from cardhouse.operators.skew import MAX_GROUP_ROWS, HotKeys
from cardhouse.queries import fraud, fraud_sql
from cardhouse.schemas import TRANSACTION_FEED
from cardhouse.sources.tables import Tables
from tests.support import (
    SECOND,
    assert_matches_sql,
    parse_time,
    to_multiset,
    make_df,
    make_transaction,
    version,
    write_tables,
)


@pytest.fixture
def small_slices(configure):
    configure(MAX_GROUP_ROWS, 25)


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(("depth", "dense"), [(1, False), (3, False), (3, True)])
def test_lags_are_correct_for_hot_and_cold_keys(spark, depth, dense):
    rng, rows = Random(depth), []
    for amount in range(150):
        timestamp = parse_time("02-01") + SECOND * rng.choice(
            [1, 30, 90]
        ) * rng.randrange(100)
        row = make_transaction(
            "1", timestamp, amount, card_num=rng.choice(["busy", "quiet", None])
        )
        rows += [row] * rng.choice([1, 1, 2, 9])
    rng.shuffle(rows)

    expected = []
    for card in ("busy", "quiet", None):
        card_rows = sorted(
            (row["trans_date"], row["amt"]) for row in rows if row["card_num"] == card
        )
        amounts = [amount for _, amount in card_rows]
        expected += zip(amounts, [None] * depth + amounts)
    lagged_df = with_lags(
        make_df(spark, TRANSACTION_FEED, rows),
        ["card_num"],
        ["trans_date", "amt"],
        {"earlier": ("amt", depth)},
        SkewProfile(
            HotKeys("card_num", spark.sql("VALUES ('busy'), (NULL) AS t(card_num)")),
            dense,
        ),
    )
    assert to_multiset(lagged_df.select("amt", "earlier")) == to_multiset(expected)


@pytest.mark.usefixtures("small_slices")
def test_finds_probing_runs_before_and_after_duplicate_burst(spark, tmp_path):
    rejects = [
        make_transaction(
            "r", parse_time("02-01") + SECOND * n, 900 - n, oper_result="REJECT"
        )
        for n in range(90)
    ]
    data_dir = write_tables(
        tmp_path,
        fact_transactions=[
            *rejects,
            *[rejects[40]] * 100,
            make_transaction("s", parse_time("02-01 00:05")),
        ],
        dim_cards_hist=[version(card_num="card", account_num="account")],
    )
    tables = Tables.in_folder(spark, data_dir)
    assert detect_account_skew(tables.traffic, tables.cards).dense
    runs_df = fraud.probing_runs(spark, data_dir)
    assert assert_matches_sql(runs_df, fraud_sql.PROBING_RUNS, data_dir) == 2
