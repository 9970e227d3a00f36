"""Test that both passes of the multi-city rule share one terminal timeline."""

from cardhouse.operators import history
from cardhouse.queries import fraud
from tests.support import to_multiset


def test_terminal_timeline_is_computed_once(spark, quiet_dir, spy):
    timeline_spy = spy(history, "_winning_periods")
    report_df = fraud.report_backfill(spark, quiet_dir)

    assert to_multiset(report_df.select("trans_id")) == {("arrived",): 1, ("try 3",): 1}
    assert [call.args[1] for call in timeline_spy.call_args_list].count(
        "terminal_id"
    ) == 1
