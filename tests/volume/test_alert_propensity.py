"""Test that the alert propensity model reuses its city lookup between fitting and scoring."""

from cardhouse.models.alert_propensity import AlertPropensityModel
from cardhouse.sources.tables import Tables
from tests.support import parse_time, to_multiset


def test_scoring_reuses_city_lookup_from_fit(spark, quiet_dir, tmp_path):
    model = AlertPropensityModel(Tables.in_folder(spark, quiet_dir), str(tmp_path))
    model.fit(parse_time("02-18"))
    scores_df = model.score(parse_time("02-11"))

    assert to_multiset(scores_df.filter("was_hit").select("card_num")) == {("trip",): 1}
    assert not any("fact_transactions" in path for path in scores_df.inputFiles())
