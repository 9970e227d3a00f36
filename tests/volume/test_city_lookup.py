"""Test that prefiltering shrinks the terminal history join without missing city changes."""

import pytest

from cardhouse.fraud import cities, desk
from cardhouse.operators.sieve import BLOOM_FILTER_WORDS, with_unambiguous_label
from cardhouse.operators.skew import MAX_GROUP_ROWS, code_of
from cardhouse.queries import fraud, fraud_sql
from tests.support import (
    SECOND,
    assert_matches_sql,
    parse_time,
    to_multiset,
    make_transaction,
    version,
    write_tables,
)


@pytest.mark.parametrize(("words", "at_least"), [(1, 0), (4096, 200)])
def test_key_gets_unambiguous_label_or_null(spark, configure, words, at_least):
    configure(BLOOM_FILTER_WORDS, words)
    keys_df = spark.range(300)
    labels_df = keys_df.selectExpr("id", "id AS label").union(
        spark.sql("VALUES (7L, 8L), (9L, 0L)")
    )
    rows = with_unambiguous_label(keys_df, "id", labels_df).collect()
    label_by_key = {key: label for key, label in rows if label is not None}

    assert sorted(key for key, _ in rows) == list(range(300))
    assert all(key == label for key, label in label_by_key.items())
    assert len(label_by_key) >= at_least and label_by_key.keys().isdisjoint({0, 7, 9})


def test_rows_from_single_city_terminals_skip_first_join(spark, quiet_dir, spy):
    join_spy = spy(cities, "join_at")

    assert to_multiset(fraud.multi_city(spark, quiet_dir).select("trans_id")) == {
        ("arrived",): 1
    }
    assert [call.args[0].count() for call in join_spy.call_args_list] == [0, 2]


def test_city_lookup_covers_only_successes_at_top_terminals(
    spark, configure, spy, tmp_path
):
    """Two synthetic terminals have a hash collision; a third changes city between transactions."""
    configure(MAX_GROUP_ROWS, 20)
    names_df = spark.range(400_000).selectExpr("md5(string(id)) AS name")
    names_by_hash_df = (
        names_df.groupBy(code_of("name"))
        .agg({"name": "collect_list"})
        .toDF("code", "names")
    )
    first_id, colliding_id = names_by_hash_df.filter("size(names) = 2").first().names
    noon = parse_time("02-10 12:00")
    moved_at = parse_time("02-10 12:05")
    terminals_by_card = {"a": [first_id, colliding_id], "b": ["van", "van", "van"]}
    rows = [
        make_transaction(f"quiet {n}", noon, card_num="c", terminal="shop")
        for n in range(30)
    ]
    for card, terminals in terminals_by_card.items():
        for n, terminal in enumerate(terminals):
            timestamp = noon + SECOND * 600 * n
            rows.append(
                make_transaction(
                    f"{card}{n}", timestamp, card_num=card, terminal=terminal
                )
            )
    city_by_terminal = {first_id: "north", colliding_id: "south", "shop": "south"}
    data_dir = write_tables(
        tmp_path / "tables",
        fact_transactions=rows,
        dim_cards_hist=[version(card_num=card, account_num="A") for card in "abc"],
        dim_accounts_hist=[version(account_num="A", client="C")],
        dim_clients_hist=[version(client_id="C")],
        dim_terminals_hist=[
            *(
                version(terminal_id=name, terminal_city=city)
                for name, city in city_by_terminal.items()
            ),
            version(end=moved_at - SECOND, terminal_id="van", terminal_city="north"),
            version(moved_at, terminal_id="van", terminal_city="east"),
        ],
    )
    with_city_spy = spy(desk, "with_city")

    result_df = fraud.top_terminals(spark, data_dir)
    assert assert_matches_sql(result_df, fraud_sql.TOP_TERMINALS, data_dir) == 2
    assert all(
        call.args[0].filter("terminal = 'shop'").isEmpty()
        for call in with_city_spy.call_args_list
    )
