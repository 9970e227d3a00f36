"""Test that the pattern rules sort and materialize only columns that they or their caller use."""

import pytest

from cardhouse.fraud import attempts, rules
from cardhouse.queries import fraud, fraud_sql
from tests.support import assert_matches_sql

RETAINED_COLUMNS = {
    "daily_summary": [],
    "cases": ["trans_id"],
    "rule_scorecard": ["trans_id"],
    "report_backfill": ["trans_id", "batch_date"],
}


@pytest.mark.parametrize("name", RETAINED_COLUMNS)
def test_unused_columns_are_pruned_before_sorting_and_materializing(
    spark, quiet_dir, spy, name
):
    moves_spy = spy(rules, "card_moves")
    probes_spy = spy(attempts, "probes_among")
    join_spy = spy(rules, "join_chain")
    result_df = getattr(fraud, name)(spark, quiet_dir)
    required_columns = {"card_num", "trans_date", *RETAINED_COLUMNS[name]}

    assert set(moves_spy.call_args.args[0].columns) == {
        *required_columns,
        "oper_result",
        "terminal",
    }
    assert set(probes_spy.call_args.args[0].columns) == {
        *required_columns,
        *attempts.ATTEMPT_ORDER,
        "account_num",
    }
    materialized_columns = [
        set(call.args[0].columns) - {"account_num"} for call in join_spy.call_args_list
    ]
    assert materialized_columns == [required_columns, required_columns]
    assert (
        assert_matches_sql(result_df, getattr(fraud_sql, name.upper()), quiet_dir) > 0
    )
