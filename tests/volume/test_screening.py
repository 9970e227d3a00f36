"""Test that, at high volume, only candidate cards are sorted and joined to client details."""

import pytest

from cardhouse.fraud import attempts, legacy, rules
from cardhouse.queries import fraud, fraud_sql
from cardhouse.sources.tables import Tables
from tests.support import assert_matches_sql, to_multiset

QUERIES = [
    "report_parity",
    "top_terminals",
    "cases",
    "report_backfill",
    "rule_scorecard",
    "daily_summary",
]


@pytest.mark.parametrize("name", QUERIES)
def test_window_functions_process_only_candidate_cards(spark, quiet_dir, spy, name):
    moves_spy = spy(rules, "card_moves")
    probes_spy = spy(attempts, "probes_among")
    join_spy = spy(rules, "join_chain")
    result_df = getattr(fraud, name)(spark, quiet_dir)

    assert (
        assert_matches_sql(result_df, getattr(fraud_sql, name.upper()), quiet_dir) > 0
    )
    assert to_multiset(moves_spy.call_args.args[0].select("card_num")) == {("trip",): 2}
    assert to_multiset(probes_spy.call_args.args[0].select("card_num")) == {
        ("probe",): 4
    }
    assert [
        call.args[1]["client"].rows.count() for call in join_spy.call_args_list
    ] == [1, 1]


def test_legacy_window_functions_process_only_candidate_cards(spark, quiet_dir, spy):
    window_spy = spy(legacy, "over_trailing_seconds")
    lags_spy = spy(legacy, "with_lags")
    tables = Tables.in_folder(spark, quiet_dir)

    assert to_multiset(legacy.multi_city(tables).select("trans_id")) == {
        ("arrived",): 2
    }
    assert to_multiset(legacy.amount_probing(tables).select("trans_id")) == {
        ("try 3",): 2
    }
    assert to_multiset(window_spy.call_args.args[0].select("card_num")) == {
        ("trip",): 2
    }
    assert to_multiset(lags_spy.call_args.args[0].select("card_num")).keys() == {
        ("probe",)
    }
