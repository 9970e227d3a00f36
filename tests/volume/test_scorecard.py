"""Test that the scorecard shuffles only labeled transaction IDs."""

from cardhouse.fraud import desk
from tests.support import to_multiset


def test_unlabeled_ids_are_filtered_before_deduplication(spark, monkeypatch):
    transactions_df = spark.range(1000).selectExpr("string(id DIV 2) AS trans_id")
    hits_df = spark.sql("SELECT '1' AS trans_id, '3' AS event_type")
    labels_df = spark.sql("""
        VALUES (1, '1', 'FRAUD'), (2, '2', 'FRAUD'), (3, 'unknown', 'FRAUD')
        AS labels(label_id, trans_id, verdict)
    """)
    input_counts = []
    original_distinct = type(transactions_df).distinct

    def distinct_spy(df):
        input_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(type(transactions_df), "distinct", distinct_spy)
    overall_df = desk.build_rule_scorecard(hits_df, transactions_df, labels_df).filter(
        "event_type = 'any'"
    )

    assert to_multiset(overall_df.select("n_flagged", "n_confirmed", "n_missed")) == {
        (1, 1, 1): 1
    }
    assert input_counts == [4]
