"""Tests for the column types materialized during terminal risk propagation."""

from cardhouse.fraud import networks
from cardhouse.sources.tables import Tables
from tests.support import to_multiset


def test_propagation_passes_materialize_only_numeric_columns(spark, quiet_dir, spy):
    materialize_spy = spy(networks, "materialize")
    transactions_df = Tables.in_folder(spark, quiet_dir).transactions
    risk_df = networks.propagate_terminal_risk(
        transactions_df, transactions_df.filter("card_num = 'trip'"), passes=2
    )

    trip_card_risk = 0.5 + (1 + 1 / 42) / 4
    assert to_multiset(risk_df) == to_multiset(
        [
            ("south", 1, 1, trip_card_risk),
            ("north", 42, 1, (trip_card_risk + 41 / 84) / 42),
        ]
    )
    last_pass_dfs = [call.args[0] for call in materialize_spy.call_args_list[-4:]]
    assert {dtype for df in last_pass_dfs for _, dtype in df.dtypes} == {
        "bigint",
        "double",
    }
