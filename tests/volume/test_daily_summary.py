"""Tests for the per-transaction data materialized while computing the daily summary."""

from cardhouse.operators import skew
from cardhouse.queries import fraud, fraud_sql
from cardhouse.sources.tables import Tables
from tests.support import assert_matches_sql


def test_string_ids_are_not_materialized_for_every_transaction(spark, quiet_dir, spy):
    materialize_spy = spy(skew, "materialize")
    summary_df = fraud.daily_summary(spark, quiet_dir)

    assert assert_matches_sql(summary_df, fraud_sql.DAILY_SUMMARY, quiet_dir) == 8
    projection_df = materialize_spy.call_args_list[0].args[0]
    assert (
        projection_df.count() == Tables.in_folder(spark, quiet_dir).transactions.count()
    )
    assert [name for name, dtype in projection_df.dtypes if dtype == "string"] == [
        "oper_result"
    ]
    assert projection_df.filter("drawn IS NOT NULL").count() < projection_df.count() / 2
