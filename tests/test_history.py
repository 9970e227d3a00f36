"""Tests for timelines, merges and repairs, using fixed cases and row-by-row reference results."""

from datetime import date
from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardhouse import schemas
from cardhouse.operators.history import History
from cardhouse.operators.rows import upsert
from cardhouse.plans import loads
from cardhouse.quality.histories import audit_history, repair_history
from cardhouse.schemas import CARDS, CLIENTS, OPEN_END
from tests.brute_force import get_latest_version
from tests.support import SECOND, parse_time, to_multiset, make_df, version

RUN_DATE = date(2024, 3, 2)
JAN = parse_time("01-01")
FEB = parse_time("02-01")
MAR = parse_time("03-01")
TONIGHT = parse_time("03-02")
TIMESTAMPS = [FEB + SECOND * offset for offset in range(12)]

# Each example contains hundreds of independent keys, so a few examples give enough coverage.
hypothesis_settings = settings(max_examples=3, deadline=None, database=None)


def make_card_version(card_num, account_num, *version_args):
    return version(*version_args, card_num=card_num, account_num=account_num)


def make_card_change(card_num, account_num, update_dt):
    return {"card_num": card_num, "account_num": account_num, "update_dt": update_dt}


def make_card_history(spark, rows):
    return History(make_df(spark, CARDS.history, rows), CARDS.key)


def to_history_multiset(rows):
    return to_multiset([row[name] for name in CARDS.history.columns] for row in rows)


def make_corrupt_history(rng):
    return [
        make_card_version(
            str(key),
            rng.choice(["a", "b", None]),
            rng.choice(TIMESTAMPS),
            rng.choice([*TIMESTAMPS, *[OPEN_END] * 4]),
            rng.choice("NNY"),
        )
        for key in range(300)
        for _ in range(rng.randint(0, 9))
    ]


@hypothesis_settings
@given(seed=st.integers())
@pytest.mark.parametrize(
    ("backdate", "crowded"), [(False, 256), (True, 256), (True, 2)]
)
def test_timeline_selects_latest_effective_version_at_each_second(
    spark, backdate, crowded, seed
):
    rows = make_corrupt_history(Random(seed))
    with patch("cardhouse.operators.history.CROWDED_PERIODS", crowded):
        periods = make_card_history(spark, rows).timeline(
            "account_num", "deleted_flg", backdate=backdate
        )
    actual = [
        (row.card_num, timestamp, row.account_num, row.deleted_flg)
        for row in periods.rows.collect()
        for timestamp in TIMESTAMPS
        if row.valid_from <= timestamp <= row.valid_until
    ]
    expected = []
    for key in {row["card_num"] for row in rows}:
        versions = [row for row in rows if row["card_num"] == key]
        for timestamp in TIMESTAMPS:
            as_of = (
                max(timestamp, min(row["effective_from"] for row in versions))
                if backdate
                else timestamp
            )
            effective_versions = [
                v for v in versions if v["effective_from"] <= as_of <= v["effective_to"]
            ]
            if latest := get_latest_version(effective_versions, CARDS):
                expected.append(
                    (key, timestamp, latest["account_num"], latest["deleted_flg"])
                )
    assert to_multiset(actual) == to_multiset(expected)


@hypothesis_settings
@given(seed=st.integers())
def test_history_repair_passes_audit_and_is_idempotent(spark, seed):
    repaired = History(
        repair_history(make_card_history(spark, make_corrupt_history(Random(seed)))),
        CARDS.key,
    )
    assert audit_history(repaired).isEmpty()
    assert to_multiset(repair_history(repaired)) == to_multiset(repaired.rows)


def test_upsert_is_idempotent(spark):
    spec = schemas.TableSpec("cards", CARDS.types)
    target_df = make_df(
        spark, spec, [make_card_version("kept", "a"), make_card_version("emptied", "a")]
    )
    updates_df = make_df(
        spark, spec, [make_card_version("emptied", None), make_card_version("new", "b")]
    )
    first_upsert_df = upsert(target_df, updates_df, CARDS.key)
    expected = [
        ("kept", "a", "kept"),
        ("emptied", None, "overwritten"),
        ("new", "b", "inserted"),
    ]
    assert to_multiset(first_upsert_df) == to_multiset(expected)
    second_upsert_df = upsert(first_upsert_df.drop("action"), updates_df, CARDS.key)
    assert to_multiset(second_upsert_df.drop("action")) == to_multiset(
        first_upsert_df.drop("action")
    )
