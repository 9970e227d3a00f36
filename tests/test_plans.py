"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

import pytest

from cardhouse import schemas
from cardhouse.fraud.attempts import with_account
from cardhouse.fraud.cities import find_hot_cards
from cardhouse.fraud.networks import find_shared_passports
from cardhouse.fraud.rules import Screening
from cardhouse.operators.days import filter_by_days
from cardhouse.operators.history import History
from cardhouse.operators.skew import MAX_GROUP_ROWS, Traffic
from cardhouse.plans.report import get_hits_for_date
from cardhouse.queries import activity, fraud
from cardhouse.runtime import materialize
from cardhouse.sources.tables import Tables
from cardhouse.warehouse.calendar import record_transaction_days
from cardhouse.warehouse.store import Warehouse
from tests.support import parse_time, make_df, make_transaction, version, write_tables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        fraud.multi_city,
        fraud.amount_probing,
        fraud.probing_runs,
        activity.daily_working_sets,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition(
    spark, small_dir, query
):
    plan = get_executed_plan(query(spark, small_dir))
    for operator in ("Cartesian", "NestedLoop", "Python", "InArrow", "SinglePartition"):
        assert operator not in plan


def test_bad_passport_query_does_not_shuffle_fact_table(spark, small_dir):
    assert "hashpartitioning" not in get_executed_plan(
        fraud.bad_passport(spark, small_dir)
    )


def test_trailing_window_uses_one_shuffle_and_prunes_columns(
    spark, configure, small_dir
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(activity.card_velocity(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "terminal" not in plan and "oper_type" not in plan


def test_date_filter_is_pushed_down_to_fact_table_scan(
    spark, configure, small_dir, tmp_path
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    table = Warehouse(spark, str(tmp_path))[schemas.TRANSACTIONS]
    stored_df = table.replace(Tables.in_folder(spark, small_dir).transactions)
    plan = get_executed_plan(
        filter_by_days(stored_df, [date(2024, 2, 10)], lookback=3600)
    )
    assert "In(trans_day, [2024-02-09,2024-02-10])" in plan


def test_hits_for_date_prunes_unrelated_batch_partitions(spark, tmp_path):
    dimension_rows = {
        "dim_cards_hist": [version(card_num="card", account_num="A")],
        "dim_accounts_hist": [version(account_num="A", client="C")],
        "dim_clients_hist": [version(client_id="C")],
        "dim_terminals_hist": [
            version(terminal_id=t, terminal_city=t) for t in ("north", "south")
        ],
    }
    warehouse = Warehouse(
        spark, str(tmp_path / "own"), write_tables(tmp_path / "base", **dimension_rows)
    )
    rows = [
        make_transaction("usual", parse_time(f"02-{day:02} 09:00"))
        for day in range(1, 21)
    ]
    rows.append(
        make_transaction(
            "early", parse_time("02-10 12:00"), batch_date=date(2023, 1, 1)
        )
    )
    other_city_row = make_transaction(
        "late", parse_time("02-10 12:30"), terminal="south"
    )
    rows.append(other_city_row | {"batch_date": date(2025, 1, 1)})
    transactions_df = make_df(spark, schemas.TRANSACTIONS, rows)
    record_transaction_days(warehouse, transactions_df)
    warehouse[schemas.TRANSACTIONS].replace(transactions_df)

    hits_df = get_hits_for_date(warehouse, date(2024, 2, 10))
    scanned_partitions = set(
        re.findall("batch_date=([0-9-]+)", " ".join(hits_df.inputFiles()))
    )
    assert scanned_partitions == {
        "2023-01-01",
        "2024-02-09",
        "2024-02-10",
        "2025-01-01",
    }
    assert [hit.trans_id for hit in hits_df.collect()] == ["late"]


def test_detects_hot_card_above_threshold(spark, configure, medium_dir):
    transactions_df = Tables.in_folder(spark, medium_dir).transactions
    assert find_hot_cards(Traffic(transactions_df)) is None
    configure(MAX_GROUP_ROWS, 90)
    top_card = (
        transactions_df.groupBy("card_num")
        .count()
        .sort("count", ascending=False)
        .first()
    )
    _, hot_df = find_hot_cards(Traffic(transactions_df)).split(transactions_df)
    assert hot_df.count() == top_card["count"]


def test_detects_all_hot_keys_in_highly_compressible_data(spark, configure):
    configure(MAX_GROUP_ROWS, 1_000)
    hot_df = materialize(
        spark.range(2_500 * 4_000).selectExpr("string(id DIV 4000) AS card_num")
    )
    assert Traffic(hot_df).busy("card_num").values.count() == 2_500


def test_pair_generation_for_hot_passport_is_partitioned_by_block(spark):
    clients = [version(client_id=str(i), passport_num="P") for i in range(1_500)]
    pairs_df = find_shared_passports(
        History(make_df(spark, schemas.CLIENTS.history, clients), "client_id")
    )
    assert re.search(
        r"hashpartitioning\(passport_num#\d+, block_a#\w+, block_b",
        get_executed_plan(pairs_df),
    )
    assert pairs_df.count() == 1_500 * 1_499 // 2


def test_hot_card_triggers_aqe_skew_join_when_broadcast_is_disabled(
    spark, configure, medium_dir
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    tables = Tables.in_folder(spark, medium_dir)
    joined_df = with_account(
        tables.transactions.repartition(8), tables.cards, tables.traffic
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)
