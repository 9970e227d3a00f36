"""Tests for prefiltering successful transactions before joining them to rejects."""

from unittest.mock import patch

from cardhouse import schemas
from cardhouse.fraud.bursts import match_retries
from tests.support import parse_time, to_multiset, make_df, make_transaction


def test_successes_without_matching_reject_are_filtered_before_join(spark):
    rows = [
        make_transaction(str(amount), parse_time("02-01 12:01"), amount)
        for amount in range(50)
    ]
    rows.append(
        make_transaction("reject", parse_time("02-01 12:00"), 7, oper_result="REJECT")
    )
    transactions_df = make_df(spark, schemas.TRANSACTION_FEED, rows)
    df_class = type(transactions_df)
    with patch.object(
        df_class, "join", autospec=True, side_effect=df_class.join
    ) as join_spy:
        pairs_df = match_retries(transactions_df)

    assert to_multiset(pairs_df.select("reject_id", "retry_id")) == {("reject", "7"): 1}
    assert to_multiset(join_spy.call_args.args[1].select("retry_id")).keys() == {("7",)}
