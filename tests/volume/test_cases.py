"""Test that the salted join of hits to cases replicates daily rows only for hot passport keys."""

from cardhouse.fraud import desk
from cardhouse.operators.skew import MAX_GROUP_ROWS, salted
from tests.support import parse_time, to_multiset


def test_only_hot_passport_keys_are_salted(spark, configure, spy):
    configure(MAX_GROUP_ROWS, 30)
    hits_df = spark.range(110).selectExpr(
        "IF(id < 10, 'quiet', 'busy') AS passport",
        "TIMESTAMP_NTZ '2024-02-10 23:00' + make_dt_interval(0, 0, int(id)) AS trans_date",
        "string(id DIV 2) AS trans_id",
        "'1' AS event_type",
    )
    salted_spy = spy(desk, "salted")
    cases_df = desk.cases(hits_df).select(
        "passport", "opened_at", "n_hits", "n_transactions"
    )

    expected = [
        ("quiet", parse_time("02-10 23:00"), 10, 5),
        ("busy", parse_time("02-10 23:10"), 100, 50),
    ]
    assert to_multiset(cases_df) == to_multiset(expected)
    salted_hits_df, salted_days_df = salted(*salted_spy.call_args.args)
    assert salted_days_df.filter("passport = 'quiet'").count() == 1
    assert (
        salted_hits_df.filter("passport = 'busy'").select("salt").distinct().count()
        > 10
    )
