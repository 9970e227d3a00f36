"""Tests for joins on skewed keys."""

import pytest

from cardhouse.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from tests.support import to_multiset


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_key_and_matches_plain_join(spark, configure, how):
    configure(MAX_BROADCAST_ROWS, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(900).selectExpr(
        "id", "IF(id < 300, 0, IF(id < 600, NULL, id)) AS key"
    )
    lookup_df = spark.range(0, 700, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], by=["id"], how=how)

    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))
    partition_sizes = to_multiset(joined_df.selectExpr("spark_partition_id()"))
    assert max(partition_sizes.values()) < partition_sizes.total() / 4
