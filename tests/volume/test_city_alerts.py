"""Tests for candidate filtering in each micro-batch of the multi-city alert stream."""

from cardhouse.sources.tables import Tables
from cardhouse.streaming import patterns
from tests.support import to_multiset


def test_cities_are_counted_only_for_cards_that_changed_city(
    spark, quiet_dir, spy, tmp_path
):
    city_counts_spy = spy(patterns, "city_counts")
    tables = Tables.in_folder(spark, quiet_dir)
    job = patterns.MultiCityAlerts(spark, str(tmp_path / "job"), tables.terminals)
    job.process(tables.transactions, 0)

    assert to_multiset(job.results().select("trans_id", "n_cities")) == {
        ("arrived", 2): 1
    }
    assert to_multiset(city_counts_spy.call_args.args[0].select("card_num")) == {
        ("trip",): 2
    }
