"""Test that the Bloom filter has no false negatives, even when saturated."""

import pytest

from cardhouse.operators.sieve import BLOOM_FILTER_WORDS, BloomFilter
from tests.support import to_multiset


@pytest.mark.parametrize(("words", "at_most"), [(1, 1000), (1024, 110)])
def test_bloom_filter_splits_all_rows_without_false_negatives(
    spark, configure, words, at_most
):
    configure(BLOOM_FILTER_WORDS, words)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    bloom_filter = BloomFilter(keys_df)
    passed = to_multiset(bloom_filter.passed(df, ["key"]))
    failed = to_multiset(bloom_filter.failed(df, ["key"]))

    assert to_multiset(keys_df) <= passed and passed.total() <= at_most
    assert passed + failed == to_multiset(df)
