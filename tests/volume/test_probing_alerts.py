"""Tests for candidate filtering in the amount-probing alert stream."""

from cardhouse.sources.tables import Tables
from cardhouse.streaming import patterns
from tests.support import to_multiset


def test_only_accounts_with_enough_rejects_are_sorted(spark, quiet_dir, spy, tmp_path):
    probes_spy = spy(patterns, "probes_among")
    tables = Tables.in_folder(spark, quiet_dir)
    job = patterns.ProbingAlerts(spark, str(tmp_path / "job"), tables.cards)
    job.process(tables.transactions, 0)

    assert to_multiset(job.results().select("trans_id")) == {("try 3",): 1}
    assert to_multiset(probes_spy.call_args.args[0].select("account_num")) == {
        ("probe",): 4
    }
